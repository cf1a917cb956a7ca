-- The narrow fact, with the delivery in which each order's kept row was received.
-- Uses: model/judged_transactions
SELECT order_id, order_date, customer_id, product_id, store_id, quantity, CAST(amount AS DECIMAL(10, 2)) AS total_sale,
       CASE WHEN received_at < '2020-01-01' THEN 1 WHEN received_at < '2020-07-01' THEN 2 ELSE 3 END AS delivery
FROM judged_transactions
WHERE reason IS NULL
