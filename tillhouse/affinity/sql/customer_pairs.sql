-- Every two different products that share a buyer, in both directions, with their buyers and their frequency.
-- Uses: model/sales
WITH bought AS (
    SELECT customer_id, product_id, count(*) AS times, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM sales
    GROUP BY customer_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*) AS shared,
       CAST(sum(a.times * b.times) AS BIGINT) AS frequency
FROM bought a
JOIN bought b ON b.customer_id = a.customer_id AND b.product_id <> a.product_id
GROUP BY ALL
