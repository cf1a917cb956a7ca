-- Weighted PageRank after twenty iterations, over links of at least three shared buyers.
-- Uses: affinity/customer_pairs
WITH RECURSIVE arcs AS MATERIALIZED (
    SELECT product_a, product_b,
           shared / sum(shared) OVER (PARTITION BY product_a) AS portion,
           count(DISTINCT product_a) OVER () AS nodes
    FROM customer_pairs
    WHERE shared >= 3
),
scores (iteration, product_id, links, score) AS (
    SELECT 0, product_a, count(*), 1 / nodes FROM arcs GROUP BY product_a, nodes
    UNION ALL
    SELECT iteration + 1, product_b, count(*), 0.15 / nodes + 0.85 * sum(score * portion)
    FROM scores JOIN arcs ON product_a = product_id
    WHERE iteration < 20
    GROUP BY iteration, product_b, nodes
)
SELECT product_id, links, score FROM scores WHERE iteration = 20
