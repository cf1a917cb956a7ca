-- Quarterly store revenue as booked, and with every sale repriced at the updated product master.
-- Uses: model/sales, model/updated_products
SELECT store_id,
       CAST(year(order_date) AS INTEGER) AS year,
       CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(sum(booked) AS DECIMAL(32, 2)) AS revenue_before,
       CAST(sum(repriced) AS DECIMAL(32, 2)) AS revenue_after,
       CAST(sum(repriced) - sum(booked) AS DECIMAL(32, 2)) AS difference
FROM (
    SELECT store_id, order_date, total_sale AS booked, 0 AS repriced FROM sales
    UNION ALL
    SELECT p.store_id, order_date, 0, coalesce(CAST(quantity AS DECIMAL(20)) * product_price, 0)
    FROM sales LEFT JOIN updated_products p USING (product_id)
)
GROUP BY ALL
