-- Each product's starting row, with a null updated_at, and its least valid update of every delivery.
-- Uses: model/products
SELECT *, CAST(NULL AS TIMESTAMP) AS updated_at FROM products
UNION ALL
SELECT product_id, product_name, CAST(price AS DECIMAL(10, 2)), supplier_id, store_id, received_at
FROM (
    SELECT *,
           trim(replace(product_price, '$', ''), ' ') AS number,
           round(TRY_CAST(regexp_replace(number, '(\.[0-9]{3})[0-9]+', '\1') AS DECIMAL(38, 3)), 2) AS price
    FROM product_updates
)
WHERE product_id IS NOT NULL
  AND length(product_name) <= 255
  AND regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
  AND abs(price) < 100000000
QUALIFY row_number() OVER (PARTITION BY product_id, received_at ORDER BY product_name, price, supplier_id, store_id) = 1
