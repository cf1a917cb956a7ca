-- The products after their updates, and what the updates did to each.
-- Uses: model/products, model/updated_products
SELECT later.*,
       CASE WHEN earlier.product_id IS NULL THEN 'inserted'
            WHEN later IS DISTINCT FROM earlier THEN 'updated'
            ELSE 'unchanged'
       END AS outcome
FROM updated_products later
LEFT JOIN products earlier ON earlier.product_id = later.product_id
