-- Mean, deviation and coefficient of variation of each store and supplier's monthly revenue.
-- Uses: model/named_sales
SELECT store_id, supplier_id,
       CAST(count(*) AS INTEGER) AS months,
       avg(revenue) AS mean_revenue,
       stddev_samp(revenue) AS stddev_revenue,
       CASE WHEN sum(revenue) <> 0 THEN stddev_revenue / abs(mean_revenue) END AS variation
FROM (SELECT store_id, supplier_id, last_day(order_date), sum(total_sale) AS revenue FROM named_sales GROUP BY ALL)
GROUP BY store_id, supplier_id
