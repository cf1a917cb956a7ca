-- The five best products of each month's weekdays and weekends.
-- Uses: model/sales
SELECT month, day_type,
       CAST(row_number() OVER (PARTITION BY month, day_type ORDER BY revenue DESC, product_id) AS INTEGER) AS position,
       product_id, revenue
FROM (
    SELECT strftime(order_date, '%Y-%m') AS month, if(isodow(order_date) >= 6, 'Weekend', 'Weekday') AS day_type,
           product_id, CAST(sum(total_sale) AS DECIMAL(20, 2)) AS revenue
    FROM sales
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 5
