-- Every staged transaction that has a product, with its amount, however large.
-- Uses: model/products
SELECT order_id, order_date, customer_id, product_id, product_name, store_id, quantity,
       CAST(CAST(quantity AS DECIMAL(20)) * product_price AS DECIMAL(21, 2)) AS total_sale
FROM staging_transactions
JOIN products USING (product_id)
