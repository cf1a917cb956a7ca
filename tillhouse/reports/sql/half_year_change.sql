-- Each product's two halves of each year, their totals, and the change in percent.
-- Uses: model/sales
SELECT * EXCLUDE (base, gain),
       CAST(CAST(sign(gain) * sign(base) * ((20000 * abs(gain) + abs(base)) // (2 * abs(base)))
                 AS DECIMAL(30)) * 0.01 AS DECIMAL(30, 2)) AS change_pct
FROM (
    SELECT product_id,
           CAST(year(order_date) AS INTEGER) AS year,
           CAST(sum(if(month(order_date) <= 6, total_sale, 0)) AS DECIMAL(20, 2)) AS h1_revenue,
           CAST(sum(if(month(order_date) > 6, total_sale, 0)) AS DECIMAL(20, 2)) AS h2_revenue,
           CAST(sum(total_sale) AS DECIMAL(20, 2)) AS year_revenue,
           CAST(sum(if(month(order_date) <= 6, quantity, 0)) AS BIGINT) AS h1_quantity,
           CAST(sum(if(month(order_date) > 6, quantity, 0)) AS BIGINT) AS h2_quantity,
           CAST(sum(quantity) AS BIGINT) AS year_quantity,
           nullif(CAST(h1_revenue * 100 AS HUGEINT), 0) AS base,
           CAST(h2_revenue * 100 AS HUGEINT) - base AS gain
    FROM sales
    WHERE product_id IS NOT NULL
    GROUP BY product_id, year(order_date)
)
