-- The least-squares line through each product's 36 monthly revenues, rounded half away from zero.
-- Uses: model/sales
WITH sold AS (
    SELECT product_id,
           (year(order_date) - 2018) * 12 + month(order_date) - 1 AS x,
           CAST(sum(total_sale) * 100 AS HUGEINT) AS cents
    FROM sales
    WHERE product_id IS NOT NULL AND year(order_date) BETWEEN 2018 AND 2020
    GROUP BY ALL
),
fitted AS (
    SELECT product_id,
           CAST(count(cents) AS INTEGER) AS months_sold,
           count(*) * sum(x * x) - sum(x) * sum(x) AS spread,
           count(*) * sum(x * cents) - sum(x) * sum(cents) AS rise,
           sum(x * x) * sum(cents) - sum(x) * sum(x * cents) AS level
    FROM (SELECT product_id, unnest(range(36)) AS x FROM (SELECT DISTINCT product_id FROM sold))
    LEFT JOIN sold USING (product_id, x)
    GROUP BY product_id
)
SELECT product_id, months_sold,
       CAST(CAST(sign(rise) * ((200 * abs(rise) + spread) // (2 * spread)) AS DECIMAL(30)) * 0.0001
            AS DECIMAL(24, 4)) AS slope,
       CAST(CAST(sign(level) * ((200 * abs(level) + spread) // (2 * spread)) AS DECIMAL(30)) * 0.0001
            AS DECIMAL(24, 4)) AS intercept
FROM fitted
