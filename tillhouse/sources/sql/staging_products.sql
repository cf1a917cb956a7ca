-- The good lines of the product feed.
-- Uses: sources/parsed_lines
SELECT numbers[1] AS product_id, fields[2] AS product_name, fields[3] AS product_price,
       numbers[4] AS supplier_id, fields[5] AS supplier_name, numbers[6] AS store_id, fields[7] AS store_name
FROM parsed_lines
WHERE feed = 'products_csv' AND reason IS NULL
