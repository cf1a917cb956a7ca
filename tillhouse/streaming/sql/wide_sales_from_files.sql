-- The wide fact of the three CSV feeds. The staged master feeds take the place of the landed staging tables.
-- Uses: sources/staging_products, sources/staging_customers, sources/filed_transactions
-- Uses: model/products, model/customers
SELECT order_id, order_date, customer_id, customer_name, gender, product_id, product_name, supplier_name,
       store_id, store_name, quantity,
       TRY_CAST(CAST(quantity AS DECIMAL(20)) * product_price AS DECIMAL(10, 2)) AS total_sale
FROM filed_transactions
JOIN products USING (product_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN suppliers USING (supplier_id)
LEFT JOIN stores USING (store_id)
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND total_sale IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name, order_date, product_id, quantity, customer_id) = 1
