-- Products with positive revenue, ranked and classed by their cumulative contribution.
-- Uses: model/sales
SELECT product_id, revenue,
       row_number() OVER ranking AS position,
       CAST(sum(revenue) OVER ranking AS DECIMAL(20, 2)) AS cumulative_revenue,
       CASE WHEN cumulative_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
            WHEN cumulative_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C'
       END AS revenue_class
FROM (SELECT product_id, CAST(sum(total_sale) AS DECIMAL(20, 2)) AS revenue FROM sales GROUP BY ALL)
WHERE product_id IS NOT NULL AND revenue > 0
WINDOW ranking AS (ORDER BY revenue DESC, product_id)
