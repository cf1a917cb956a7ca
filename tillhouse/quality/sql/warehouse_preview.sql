-- The ten rows with the smallest keys of each warehouse table.
-- Uses: model/stores, model/suppliers, model/products, model/customers, model/sales
SELECT *
FROM (
    SELECT 'products' AS table_name, product_id AS row_id, product_name AS name, product_price AS amount FROM products
    UNION ALL SELECT 'stores', store_id, store_name, NULL FROM stores
    UNION ALL SELECT 'suppliers', supplier_id, supplier_name, NULL FROM suppliers
    UNION ALL SELECT 'customers', customer_id, customer_name, NULL FROM customers
    UNION ALL SELECT 'sales', order_id, NULL, total_sale FROM sales
)
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY row_id) <= 10
