-- Every store's revenue on every day of 2019, with its trailing week and its year to date.
-- Uses: model/sales, model/stores
SELECT stores.store_id,
       sale_date,
       CAST(coalesce(sum(earned) FILTER (day = sale_date), 0) AS DECIMAL(20, 2)) AS revenue,
       CAST(coalesce(sum(earned) FILTER (day > sale_date - 7), 0) AS DECIMAL(20, 2)) AS week_revenue,
       CAST(coalesce(sum(earned) FILTER (year(day) = 2019), 0) AS DECIMAL(20, 2)) AS ytd_revenue
FROM (SELECT store_id, DATE '2019-01-01' + CAST(unnest(range(365)) AS INTEGER) AS sale_date FROM stores) stores
LEFT JOIN (SELECT store_id, CAST(order_date AS DATE) AS day, sum(total_sale) AS earned FROM sales GROUP BY ALL) days
       ON days.store_id = stores.store_id AND day <= sale_date
GROUP BY ALL
