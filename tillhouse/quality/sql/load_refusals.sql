-- How many rows each of the five tables refuses in a full load, per reason.
-- Uses: model/judged_transactions
WITH priced AS (
    SELECT *,
           trim(replace(product_price, '$', ''), ' ') AS number,
           round(TRY_CAST(regexp_replace(number, '(\.[0-9]{3})[0-9]+', '\1') AS DECIMAL(38, 3)), 2) AS price
    FROM staging_products
),
masters (table_name, id, problem) AS (
    SELECT 'products', product_id,
           CASE WHEN product_id IS NULL OR product_name IS NULL OR product_price IS NULL THEN 'missing_value'
                WHEN length(product_name) > 255 THEN 'too_long'
                WHEN NOT regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'unparsable'
                WHEN price IS NULL OR abs(price) >= 100000000 THEN 'out_of_range'
                WHEN supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers)
                    THEN 'unknown_supplier'
                WHEN store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores) THEN 'unknown_store'
           END
    FROM priced
    UNION ALL
    SELECT 'customers', customer_id,
           CASE WHEN length(customer_name) > 255 THEN 'too_long'
                WHEN customer_id IS NULL OR customer_name IS NULL THEN 'missing_value'
           END
    FROM staging_customers
),
refusals (table_name, reason) AS (
    SELECT table_name,
           coalesce(problem, if(row_number() OVER (PARTITION BY table_name, id, problem) > 1, 'repeated_id', NULL))
    FROM masters
    UNION ALL
    SELECT 'stores',
           CASE WHEN store_name IS NULL THEN 'missing_value'
                WHEN length(store_name) > 255 THEN 'too_long'
                ELSE 'conflicting_name'
           END
    FROM (SELECT store_id, store_name FROM staging_products WHERE store_id IS NOT NULL EXCEPT SELECT * FROM stores)
    UNION ALL
    SELECT 'suppliers', if(supplier_name IS NULL, 'missing_value', 'too_long')
    FROM (SELECT DISTINCT supplier_id, supplier_name FROM staging_products WHERE supplier_id IS NOT NULL)
    ANTI JOIN suppliers USING (supplier_id)
    UNION ALL
    SELECT 'sales', reason FROM judged_transactions
)
SELECT table_name, reason, count(*) AS row_count
FROM refusals
WHERE reason IS NOT NULL
GROUP BY ALL
