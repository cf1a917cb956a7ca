-- Each customer's purchases in one row.
-- Uses: model/sales, model/customers
SELECT customer_id, gender,
       count(order_id) AS order_count,
       CAST(coalesce(sum(total_sale), 0) AS DECIMAL(20, 2)) AS revenue,
       count(DISTINCT product_id) AS distinct_products,
       min(order_date) AS first_order,
       max(order_date) AS last_order,
       first(product_id ORDER BY spent DESC, product_id) FILTER (product_id IS NOT NULL) AS top_product_id
FROM customers
LEFT JOIN (SELECT *, sum(total_sale) OVER (PARTITION BY customer_id, product_id) AS spent FROM sales)
    USING (customer_id)
GROUP BY ALL
