-- The orders that are not in the narrow fact, but are valid against the updated dimensions.
-- Uses: model/sales, model/updated_products, model/updated_customers
SELECT order_id, order_date, customer_id, t.product_id, store_id, quantity,
       TRY_CAST(CAST(quantity AS DECIMAL(20)) * coalesce(product_price, 0) AS DECIMAL(10, 2)) AS total_sale
FROM (SELECT * FROM staging_transactions ANTI JOIN sales USING (order_id)) t
LEFT JOIN updated_products p ON p.product_id = t.product_id
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND total_sale IS NOT NULL
  AND (t.product_id IS NULL OR p.product_id IS NOT NULL)
  AND customer_id IN (SELECT customer_id FROM updated_customers)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY received_at, order_date, t.product_id, quantity, customer_id
) = 1
