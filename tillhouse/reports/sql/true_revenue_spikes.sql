-- Product days flagged on their true revenue.
-- Uses: reports/sales_with_means
SELECT product_name, sale_date, avg_sale,
       CAST(sum(amount) AS DECIMAL(30, 2)) AS total_sale,
       if(total_sale > 2 * avg_sale, 'Outlier', 'Normal') AS spike_status
FROM sales_with_means
GROUP BY product_name, sale_date, avg_sale
