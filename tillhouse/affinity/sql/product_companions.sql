-- Each product's five most frequent companions.
-- Uses: affinity/customer_pairs
SELECT product_a AS product_id,
       CAST(row_number() OVER (PARTITION BY product_a ORDER BY frequency DESC, product_b) AS INTEGER) AS position,
       product_b AS companion_id,
       frequency
FROM customer_pairs
QUALIFY position <= 5
