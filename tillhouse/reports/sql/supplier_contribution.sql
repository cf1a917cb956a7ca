-- Revenue by store, supplier and product name.
-- Uses: model/named_sales
SELECT store_name, supplier_name, product_name AS product_category,
       CAST(sum(total_sale) AS DECIMAL(20, 2)) AS total_contribution
FROM named_sales
GROUP BY ALL
