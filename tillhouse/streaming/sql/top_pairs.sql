-- The five product pairs most often bought by the same customer, known or not.
-- Uses: model/priced_orders
WITH bought AS (SELECT customer_id, product_id, count(*) AS times FROM priced_orders GROUP BY ALL)
SELECT a.product_id AS product_a, b.product_id AS product_b, CAST(sum(a.times * b.times) AS BIGINT) AS frequency
FROM bought a
JOIN bought b ON b.customer_id = a.customer_id AND a.product_id < b.product_id
GROUP BY ALL
ORDER BY frequency DESC, product_a, product_b
LIMIT 5
