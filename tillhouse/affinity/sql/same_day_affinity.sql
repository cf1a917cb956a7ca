-- Pairs that are in at least three baskets of one customer and day, with confidence and lift.
-- Uses: model/sales
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding, count(DISTINCT (customer_id, day)) OVER () AS total
    FROM (SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS day, product_id FROM sales)
    WHERE product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
       count(*) AS baskets,
       baskets / a.holding AS confidence_ab,
       baskets / b.holding AS confidence_ba,
       baskets * a.total / (a.holding * b.holding) AS lift
FROM members a
JOIN members b USING (customer_id, day)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding, a.total
HAVING baskets >= 3
