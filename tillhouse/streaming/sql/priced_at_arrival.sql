-- Each transaction priced with the version of its product that was current when it was received.
-- Uses: model/product_versions
SELECT order_id, received_at, t.product_id, quantity, updated_at AS version_at, product_price, store_id,
       CAST(CAST(quantity AS DECIMAL(20)) * product_price AS DECIMAL(21, 2)) AS total_sale
FROM staging_transactions t
ASOF JOIN (SELECT *, coalesce(updated_at, TIMESTAMP '-infinity') AS since FROM product_versions) v
       ON v.product_id = t.product_id AND t.received_at >= v.since
