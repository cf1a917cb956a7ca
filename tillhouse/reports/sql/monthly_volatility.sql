-- The change in percent since a store and supplier's nearest earlier month, rounded half away from zero.
-- Uses: model/named_sales
SELECT store_name, supplier_name, month,
       CAST(coalesce(CAST(sign(cents - base) * sign(base)
                          * ((2000000 * abs(cents - base) + abs(base)) // (2 * abs(base)))
                          AS DECIMAL(30)), 0) * 0.0001 AS DECIMAL(30, 4)) AS volatility
FROM (
    SELECT *, nullif(lag(cents) OVER (PARTITION BY store_name, supplier_name ORDER BY month), 0) AS base
    FROM (
        SELECT store_name, supplier_name, strftime(order_date, '%Y-%m') AS month,
               CAST(sum(total_sale) * 100 AS HUGEINT) AS cents
        FROM named_sales
        GROUP BY ALL
    )
)
