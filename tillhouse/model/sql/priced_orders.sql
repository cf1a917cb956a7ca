-- The first valid arrival of each order with a known product, whatever its customer.
-- Uses: model/products
SELECT t.*, p.product_name, p.supplier_id, p.store_id,
       TRY_CAST(CAST(t.quantity AS DECIMAL(20)) * p.product_price AS DECIMAL(10, 2)) AS total_sale
FROM staging_transactions t
JOIN products p USING (product_id)
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND total_sale IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY received_at, order_date, product_id, quantity, customer_id
) = 1
