-- Orders, units, revenue and late orders per store and hour.
-- Uses: model/priced_orders
SELECT store_id, date_trunc('hour', order_date) AS hour_start,
       count(*) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_sale) AS DECIMAL(20, 2)) AS revenue,
       count(*) FILTER (received_at > order_date + INTERVAL 24 HOUR) AS late_orders
FROM priced_orders
GROUP BY ALL
