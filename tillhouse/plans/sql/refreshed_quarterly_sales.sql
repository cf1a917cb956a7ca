-- Quarterly revenue per store name, split by whether a sale was received before July 2020.
-- Uses: model/judged_transactions, model/stores
SELECT store_name,
       strftime(order_date, '%Y') AS year,
       CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(sum(amount) FILTER (received_at < '2020-07-01') AS DECIMAL(20, 2)) AS previous_sales,
       count(*) FILTER (received_at >= '2020-07-01') AS new_orders,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS total_sales
FROM judged_transactions
JOIN stores USING (store_id)
WHERE reason IS NULL
GROUP BY ALL
