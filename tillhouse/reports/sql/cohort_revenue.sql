-- Active customers and revenue by the month of customers' first order and the months since.
-- Uses: model/sales
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', cohort, date_trunc('month', order_date)) AS INTEGER) AS months_since,
       cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       CAST(sum(total_sale) AS DECIMAL(20, 2)) AS revenue
FROM sales
JOIN (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM (SELECT customer_id, date_trunc('month', min(order_date)) AS cohort FROM sales GROUP BY ALL)
) USING (customer_id)
GROUP BY ALL
