-- Revenue by season and product name.
-- Uses: model/sales, model/products
SELECT ['Winter', 'Spring', 'Summer', 'Fall'][month(order_date) % 12 // 3 + 1] AS season,
       product_name,
       CAST(sum(total_sale) AS DECIMAL(20, 2)) AS total_sales
FROM sales
JOIN products USING (product_id)
GROUP BY ALL
