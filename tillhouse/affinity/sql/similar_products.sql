-- Pairs of products with ten buyers each, whose common buyers are at least 30% of the buyers of either.
-- Uses: affinity/customer_pairs
SELECT product_a, product_b, shared / (buyers_a + buyers_b - shared) AS similarity
FROM customer_pairs
WHERE product_a < product_b AND least(buyers_a, buyers_b) >= 10 AND 10 * shared >= 3 * (buyers_a + buyers_b - shared)
