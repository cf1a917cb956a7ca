-- Product days flagged on revenue weighted by the day's number of sales.
-- Uses: reports/sales_with_means
SELECT product_name, sale_date, avg_sale,
       CAST(sum(amount * day_orders) AS DECIMAL(30, 2)) AS total_sale,
       if(total_sale > 2 * avg_sale, 'Outlier', 'Normal') AS spike_status
FROM sales_with_means
GROUP BY product_name, sale_date, avg_sale
