-- Each run of a customer's orders with no pause of more than thirty minutes.
-- Uses: model/priced_orders
SELECT customer_id, min(order_date) AS visit_start, max(order_date) AS visit_end,
       count(*) AS order_count,
       count(DISTINCT product_id) AS distinct_products,
       CAST(sum(total_sale) AS DECIMAL(20, 2)) AS revenue
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY order_date) AS visit
    FROM (
        SELECT *,
               order_date - INTERVAL 30 MINUTE > lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
                   AS after_pause
        FROM priced_orders
        WHERE customer_id IS NOT NULL
    )
)
GROUP BY customer_id, visit
