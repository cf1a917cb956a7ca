-- Keys that are null or occur more than once among the raw rows offered to a table.
SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'sales' AS table_name, order_id AS key_value FROM staging_transactions
    UNION ALL SELECT 'products', product_id FROM staging_products
    UNION ALL SELECT 'customers', customer_id FROM staging_customers
    UNION ALL SELECT 'stores', store_id FROM staging_products WHERE store_id IS NOT NULL GROUP BY store_id, store_name
)
GROUP BY ALL
HAVING key_value IS NULL OR count(*) > 1
