-- Rows offered to, accepted by and refused by each table, and whether a strict load publishes them.
-- Uses: model/stores, model/suppliers, model/products, model/customers, model/sales
SELECT *, rows_offered - rows_accepted AS rows_refused, bool_and(rows_offered = rows_accepted) OVER () AS published
FROM (
    VALUES ('stores',
            (SELECT count(DISTINCT (store_id, store_name)) FROM staging_products WHERE store_id IS NOT NULL),
            (SELECT count(*) FROM stores)),
           ('suppliers', (SELECT count(DISTINCT supplier_id) FROM staging_products), (SELECT count(*) FROM suppliers)),
           ('products', (SELECT count(*) FROM staging_products), (SELECT count(*) FROM products)),
           ('customers', (SELECT count(*) FROM staging_customers), (SELECT count(*) FROM customers)),
           ('sales',
            (SELECT count(*) FROM staging_transactions SEMI JOIN customers USING (customer_id)),
            (SELECT count(*) FROM sales))
) counts (table_name, rows_offered, rows_accepted)
