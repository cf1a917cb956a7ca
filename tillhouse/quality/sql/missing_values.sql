-- One row per staged row and required column that is null.
SELECT *
FROM (
    SELECT 'staging_transactions' AS table_name,
           order_id AS row_id,
           unnest([if(order_id IS NULL, 'order_id', NULL),
                   if(order_date IS NULL, 'order_date', NULL),
                   if(quantity IS NULL, 'quantity', NULL)]) AS column_name
    FROM staging_transactions
    UNION ALL
    SELECT 'staging_customers',
           customer_id,
           unnest([if(customer_id IS NULL, 'customer_id', NULL), if(customer_name IS NULL, 'customer_name', NULL)])
    FROM staging_customers
    UNION ALL
    SELECT 'staging_products',
           product_id,
           unnest([if(product_id IS NULL, 'product_id', NULL),
                   if(product_name IS NULL, 'product_name', NULL),
                   if(product_price IS NULL, 'product_price', NULL),
                   if(supplier_id IS NOT NULL AND supplier_name IS NULL, 'supplier_name', NULL),
                   if(store_id IS NOT NULL AND store_name IS NULL, 'store_name', NULL)])
    FROM staging_products
)
WHERE column_name IS NOT NULL
