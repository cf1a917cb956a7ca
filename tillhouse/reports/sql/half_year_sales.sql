-- Revenue and units per product name and half of the year.
-- Uses: model/sales, model/products
SELECT product_name,
       if(quarter(order_date) <= 2, 'H1', 'H2') AS half_year,
       CAST(sum(total_sale) AS DECIMAL(20, 2)) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM sales
JOIN products USING (product_id)
GROUP BY ALL
