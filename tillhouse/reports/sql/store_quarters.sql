-- Each store's revenue per calendar quarter, also in whole cents, so that ratios can be rounded exactly.
-- Uses: model/sales
SELECT store_id,
       CAST(year(order_date) AS INTEGER) AS year,
       CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(sum(total_sale) AS DECIMAL(20, 2)) AS revenue,
       CAST(sum(total_sale) * 100 AS HUGEINT) AS cents
FROM sales
GROUP BY ALL
