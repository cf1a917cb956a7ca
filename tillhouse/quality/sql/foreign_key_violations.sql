-- Staged rows that point to something missing from its dimension.
-- Uses: model/stores, model/suppliers, model/products, model/customers
SELECT *
FROM (
    SELECT 'staging_transactions' AS table_name, order_id AS row_id,
           'customer_id' AS column_name, customer_id AS missing_id
    FROM staging_transactions ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'staging_transactions', order_id, 'product_id', product_id
    FROM staging_transactions ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'staging_products', product_id, 'supplier_id', supplier_id
    FROM staging_products ANTI JOIN suppliers USING (supplier_id)
    UNION ALL
    SELECT 'staging_products', product_id, 'store_id', store_id
    FROM staging_products ANTI JOIN stores USING (store_id)
)
WHERE missing_id IS NOT NULL
