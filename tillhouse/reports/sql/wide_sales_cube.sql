-- The wide fact by every subset of year, store name and gender.
-- Uses: model/wide_sales
SELECT CAST(grouping(year, store_name, gender) AS INTEGER) AS rolled_up, year, store_name, gender,
       count(*) AS order_count,
       count(DISTINCT customer_id) AS buyers,
       CAST(sum(total_sale) AS DECIMAL(20, 2)) AS revenue
FROM (SELECT *, CAST(year(order_date) AS INTEGER) AS year FROM wide_sales)
GROUP BY CUBE (year, store_name, gender)
HAVING count(*) > 0
