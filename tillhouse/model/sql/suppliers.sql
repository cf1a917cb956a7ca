-- Each supplier under its least usable name.
SELECT supplier_id, min(supplier_name) AS supplier_name
FROM staging_products
WHERE supplier_id IS NOT NULL AND length(supplier_name) <= 255
GROUP BY supplier_id
