-- The orders on which the narrow and the wide fact disagree.
-- Uses: model/sales, model/wide_sales
SELECT coalesce(n.order_id, w.order_id) AS order_id,
       CASE WHEN w.order_id IS NULL THEN 'only_narrow'
            WHEN n.order_id IS NULL THEN 'only_wide'
            ELSE 'differs'
       END AS status,
       n.total_sale AS narrow_total,
       w.total_sale AS wide_total
FROM sales n
FULL JOIN wide_sales w ON w.order_id = n.order_id
WHERE (n.order_date, n.customer_id, n.product_id, n.store_id, n.quantity, n.total_sale)
      IS DISTINCT FROM (w.order_date, w.customer_id, w.product_id, w.store_id, w.quantity, w.total_sale)
