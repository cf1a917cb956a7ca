-- Orders and revenue per store name and quarter.
-- Uses: model/priced_orders, model/stores
SELECT store_name, strftime(order_date, '%Y') AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
       count(*) AS order_count, CAST(sum(total_sale) AS DECIMAL(20, 2)) AS total_sales
FROM priced_orders
JOIN stores USING (store_id)
GROUP BY ALL
