-- The orders that are not in the wide fact, but can be priced with the updated products.
-- Uses: model/priced_orders, model/updated_products, model/updated_customers
SELECT order_id, order_date, customer_id, customer_name, gender, product_id, product_name, supplier_name,
       store_id, store_name, quantity,
       TRY_CAST(CAST(quantity AS DECIMAL(20)) * product_price AS DECIMAL(10, 2)) AS total_sale
FROM (SELECT * FROM staging_transactions ANTI JOIN priced_orders USING (order_id))
JOIN updated_products USING (product_id)
LEFT JOIN updated_customers USING (customer_id)
LEFT JOIN suppliers USING (supplier_id)
LEFT JOIN stores USING (store_id)
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND total_sale IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY received_at, order_date, product_id, quantity, customer_id
) = 1
