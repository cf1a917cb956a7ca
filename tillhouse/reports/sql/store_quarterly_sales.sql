-- Revenue per store name, year and quarter.
-- Uses: reports/store_quarters, model/stores
SELECT store_name, printf('%04d', year) AS year, quarter, CAST(sum(revenue) AS DECIMAL(20, 2)) AS total_sales
FROM store_quarters
JOIN stores USING (store_id)
GROUP BY ALL
