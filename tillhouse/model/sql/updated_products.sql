-- The product dimension after all updates.
-- Uses: model/latest_product_versions
SELECT * EXCLUDE (updated_at)
FROM latest_product_versions
