-- The five most frequent product pairs.
-- Uses: affinity/customer_pairs
SELECT product_a, product_b, frequency
FROM customer_pairs
WHERE product_a < product_b
ORDER BY frequency DESC, product_a, product_b
LIMIT 5
