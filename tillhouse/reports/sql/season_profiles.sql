-- Every product's revenue in the four seasons, and the best season in which it has a sale.
-- Uses: model/sales, model/products
SELECT product_id,
       CAST(coalesce(sum(revenue) FILTER (season = 1), 0) AS DECIMAL(20, 2)) AS winter,
       CAST(coalesce(sum(revenue) FILTER (season = 2), 0) AS DECIMAL(20, 2)) AS spring,
       CAST(coalesce(sum(revenue) FILTER (season = 3), 0) AS DECIMAL(20, 2)) AS summer,
       CAST(coalesce(sum(revenue) FILTER (season = 4), 0) AS DECIMAL(20, 2)) AS fall,
       ['Winter', 'Spring', 'Summer', 'Fall'][first(season ORDER BY revenue DESC, season)] AS peak_season
FROM products
LEFT JOIN (
    SELECT product_id, month(order_date) % 12 // 3 + 1 AS season, sum(total_sale) AS revenue FROM sales GROUP BY ALL
) USING (product_id)
GROUP BY product_id
