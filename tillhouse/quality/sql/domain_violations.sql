-- One row per staged row and value that does not fit its warehouse type.
-- Uses: model/priced_transactions
SELECT 'staging_customers' AS table_name, customer_id AS row_id, 'customer_name' AS column_name, 'too_long' AS problem
FROM staging_customers WHERE length(customer_name) > 255
UNION ALL
SELECT 'staging_products', product_id, column_name, 'too_long'
FROM staging_products UNPIVOT (name FOR column_name IN (product_name, supplier_name, store_name))
WHERE length(name) > 255
UNION ALL
SELECT 'staging_products', product_id, 'product_price', if(is_plain, 'out_of_range', 'unparsable')
FROM (
    SELECT product_id,
           trim(replace(product_price, '$', ''), ' ') AS number,
           regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AS is_plain,
           round(TRY_CAST(regexp_replace(number, '(\.[0-9]{3})[0-9]+', '\1') AS DECIMAL(38, 3)), 2) AS price
    FROM staging_products
    WHERE product_price IS NOT NULL
)
WHERE NOT is_plain OR price IS NULL OR abs(price) >= 100000000
UNION ALL
SELECT 'staging_transactions', order_id, 'total_sale', 'out_of_range'
FROM priced_transactions WHERE abs(total_sale) >= 100000000
