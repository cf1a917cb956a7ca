-- Each product's least valid row, with its price as money.
-- Uses: model/stores, model/suppliers
SELECT product_id, product_name, CAST(price AS DECIMAL(10, 2)) AS product_price, supplier_id, store_id
FROM (
    SELECT *,
           trim(replace(product_price, '$', ''), ' ') AS number,
           round(TRY_CAST(regexp_replace(number, '(\.[0-9]{3})[0-9]+', '\1') AS DECIMAL(38, 3)), 2) AS price
    FROM staging_products
)
WHERE product_id IS NOT NULL
  AND length(product_name) <= 255
  AND regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
  AND abs(price) < 100000000
  AND (supplier_id IS NULL OR supplier_id IN (SELECT supplier_id FROM suppliers))
  AND (store_id IS NULL OR store_id IN (SELECT store_id FROM stores))
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_name, price, supplier_id, store_id) = 1
