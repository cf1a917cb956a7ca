-- Every staged transaction, priced, with the reason why it is not in the narrow fact, if any.
-- Uses: model/products, model/customers
SELECT * REPLACE (coalesce(reason, CASE WHEN row_number() OVER arrivals > 1 THEN 'repeated_order' END) AS reason)
FROM (
    SELECT t.*,
           p.store_id,
           coalesce(CAST(t.quantity AS DECIMAL(20)) * p.product_price, 0) AS amount,
           CASE WHEN c.customer_id IS NULL THEN 'unknown_customer'
                WHEN t.order_id IS NULL OR t.order_date IS NULL OR t.quantity IS NULL THEN 'missing_value'
                WHEN t.product_id IS NOT NULL AND p.product_id IS NULL THEN 'unknown_product'
                WHEN abs(amount) >= 100000000 THEN 'out_of_range'
           END AS reason
    FROM staging_transactions t
    LEFT JOIN products p ON p.product_id = t.product_id
    LEFT JOIN customers c ON c.customer_id = t.customer_id
)
WINDOW arrivals AS (PARTITION BY order_id, reason ORDER BY received_at, order_date, product_id, quantity, customer_id)
