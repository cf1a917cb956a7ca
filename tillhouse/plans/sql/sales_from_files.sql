-- The narrow fact of the three CSV feeds. The staged master feeds take the place of the landed staging tables.
-- Uses: sources/staging_products, sources/staging_customers, sources/filed_transactions
-- Uses: model/products, model/customers
SELECT order_id, order_date, customer_id, t.product_id, store_id, quantity,
       TRY_CAST(CAST(quantity AS DECIMAL(20)) * coalesce(product_price, 0) AS DECIMAL(10, 2)) AS total_sale
FROM filed_transactions t
LEFT JOIN products p ON p.product_id = t.product_id
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND total_sale IS NOT NULL
  AND (t.product_id IS NULL OR p.product_id IS NOT NULL)
  AND customer_id IN (SELECT customer_id FROM customers)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date, t.product_id, quantity, customer_id) = 1
