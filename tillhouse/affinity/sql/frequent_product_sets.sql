-- All sets of two or more products that at least ten customers, and 0.2% of all, have bought in full.
-- Uses: model/sales
WITH RECURSIVE bought AS MATERIALIZED (
    SELECT *, greatest(10, ceil(count(DISTINCT customer_id) OVER () / 500)) AS needed
    FROM (SELECT DISTINCT customer_id, product_id FROM sales WHERE product_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY product_id) >= needed
),
held (customer_id, product_ids) AS (
    SELECT customer_id, [product_id] FROM bought
    UNION ALL
    SELECT held.customer_id, list_append(product_ids, product_id)
    FROM held JOIN bought ON bought.customer_id = held.customer_id AND product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= needed
)
SELECT product_ids, CAST(len(product_ids) AS INTEGER) AS set_size, count(*) AS buyers
FROM held
WHERE len(product_ids) > 1
GROUP BY product_ids
