-- Each sale with its product's name, its product's exact mean sale, and the number of its product's sales that day.
-- Uses: model/sales, model/products
SELECT product_name, sale_date, total_sale AS amount, day_orders,
       CAST(CAST(sign(cents) * ((20000 * abs(cents) + orders) // (2 * orders)) AS DECIMAL(30)) * 0.000001
            AS DECIMAL(14, 6)) AS avg_sale
FROM (
    SELECT *,
           CAST(order_date AS DATE) AS sale_date,
           CAST(sum(total_sale) OVER (PARTITION BY product_id) * 100 AS HUGEINT) AS cents,
           count(*) OVER (PARTITION BY product_id) AS orders,
           count(*) OVER (PARTITION BY product_id, CAST(order_date AS DATE)) AS day_orders
    FROM sales
)
JOIN products USING (product_id)
