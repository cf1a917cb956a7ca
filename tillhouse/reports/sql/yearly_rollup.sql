-- Revenue by year, store, supplier and product, with subtotals and a grand total.
-- Uses: model/named_sales
SELECT year, coalesce(COLUMNS('_name$'), 'Total'), total_revenue
FROM (
    SELECT year, store_name, supplier_name, product_name, CAST(sum(total_sale) AS DECIMAL(20, 2)) AS total_revenue
    FROM (SELECT *, CAST(year(order_date) AS INTEGER) AS year FROM named_sales)
    GROUP BY ROLLUP (year, store_name, supplier_name, product_name)
    HAVING count(*) > 0
)
