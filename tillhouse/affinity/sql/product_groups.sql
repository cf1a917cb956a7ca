-- Each sold product with the smallest product that it reaches through links of shared buyers.
-- Uses: model/sales, affinity/customer_pairs
WITH RECURSIVE links AS MATERIALIZED (
    SELECT product_a, product_b FROM customer_pairs WHERE shared >= 3 AND 10 * shared >= buyers_a + buyers_b - shared
),
reached (product_id, origin) AS (
    SELECT DISTINCT product_id, product_id FROM sales WHERE product_id IS NOT NULL
    UNION
    SELECT product_b, origin FROM reached JOIN links ON product_a = product_id WHERE origin < product_b
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY product_id
