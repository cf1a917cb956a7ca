-- Each store's growth over the calendar quarter before and over the same quarter a year earlier.
-- Uses: reports/store_quarters
SELECT store_id, year, quarter, revenue,
       max(growth) FILTER (distance = 1) AS quarter_growth,
       max(growth) FILTER (distance = 4) AS year_growth
FROM (
    SELECT this.*,
           4 * (this.year - other.year) + this.quarter - other.quarter AS distance,
           nullif(other.cents, 0) AS base,
           this.cents - base AS gain,
           CAST(CAST(sign(gain) * sign(base) * ((20000 * abs(gain) + abs(base)) // (2 * abs(base)))
                     AS DECIMAL(30)) * 0.01 AS DECIMAL(30, 2)) AS growth
    FROM store_quarters this
    JOIN store_quarters other ON other.store_id IS NOT DISTINCT FROM this.store_id
)
GROUP BY ALL
