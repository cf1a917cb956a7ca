-- Each product's latest version, with the time of its delivery.
-- Uses: model/product_versions
SELECT *
FROM product_versions
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST) = 1
