-- Each store under its least usable name.
SELECT store_id, min(store_name) AS store_name
FROM staging_products
WHERE store_id IS NOT NULL AND length(store_name) <= 255
GROUP BY store_id
