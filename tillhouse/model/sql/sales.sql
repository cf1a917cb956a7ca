-- The narrow fact: the first valid arrival of each order of a known customer.
-- Uses: model/judged_transactions
SELECT order_id, order_date, customer_id, product_id, store_id, quantity, CAST(amount AS DECIMAL(10, 2)) AS total_sale
FROM judged_transactions
WHERE reason IS NULL
