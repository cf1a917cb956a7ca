-- Each supplier's revenue, share and rank in a store's year.
-- Uses: model/named_sales
SELECT store_id, year, supplier_id, revenue,
       CAST(CAST(sign(cents) * sign(base) * ((20000 * abs(cents) + abs(base)) // (2 * abs(base)))
                 AS DECIMAL(30)) * 0.01 AS DECIMAL(30, 2)) AS share_pct,
       CAST(rank() OVER (PARTITION BY store_id, year ORDER BY revenue DESC) AS INTEGER) AS supplier_rank
FROM (
    SELECT *, nullif(sum(cents) OVER (PARTITION BY store_id, year), 0) AS base
    FROM (
        SELECT store_id, CAST(year(order_date) AS INTEGER) AS year, supplier_id,
               CAST(sum(total_sale) AS DECIMAL(20, 2)) AS revenue,
               CAST(sum(total_sale) * 100 AS HUGEINT) AS cents
        FROM named_sales
        GROUP BY ALL
    )
)
