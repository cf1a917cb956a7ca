-- The five highest-earning combinations of month, day type and product.
-- Uses: model/sales
SELECT strftime(order_date, '%Y-%m') AS month,
       if(isodow(order_date) >= 6, 'Weekend', 'Weekday') AS day_type,
       product_id,
       CAST(sum(total_sale) AS DECIMAL(20, 2)) AS revenue
FROM sales
GROUP BY ALL
ORDER BY revenue DESC, month, day_type, product_id NULLS FIRST
LIMIT 5
