-- Each store's five best products per month.
-- Uses: model/priced_orders
SELECT store_id, month,
       CAST(row_number() OVER (PARTITION BY store_id, month ORDER BY revenue DESC, product_id) AS INTEGER) AS position,
       product_id, revenue
FROM (
    SELECT store_id, strftime(order_date, '%Y-%m') AS month, product_id,
           CAST(sum(total_sale) AS DECIMAL(20, 2)) AS revenue
    FROM priced_orders
    WHERE store_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 5
