-- Each store's quarters of 2019, with the growth over the nearest earlier one, rounded half away from zero.
-- Uses: reports/store_quarters
SELECT store_id, quarter, revenue AS total_revenue,
       CAST(CAST(sign(cents - base) * sign(base) * ((20000 * abs(cents - base) + abs(base)) // (2 * abs(base)))
                 AS DECIMAL(30)) * 0.01 AS DECIMAL(30, 2)) AS growth_rate
FROM (
    SELECT *, nullif(lag(cents) OVER (PARTITION BY store_id ORDER BY quarter), 0) AS base
    FROM store_quarters
    WHERE year = 2019
)
