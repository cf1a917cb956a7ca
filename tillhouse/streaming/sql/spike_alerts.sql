-- Product days that earn over twice the mean of at least seven selling days in the four weeks before.
-- Uses: model/priced_orders
SELECT today.product_id, today.sale_date, today.day_revenue,
       CAST(count(*) OVER baseline AS INTEGER) AS baseline_days,
       CAST(sum(day_revenue) OVER baseline AS DECIMAL(20, 2)) AS baseline_revenue
FROM (
    SELECT product_id, CAST(order_date AS DATE) AS sale_date, CAST(sum(total_sale) AS DECIMAL(20, 2)) AS day_revenue
    FROM priced_orders
    GROUP BY ALL
) today
WINDOW baseline AS (
    PARTITION BY product_id ORDER BY sale_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY baseline_days >= 7 AND day_revenue * baseline_days > 2 * baseline_revenue
