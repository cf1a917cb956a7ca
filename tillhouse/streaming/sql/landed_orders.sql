-- The first row of each order, unchanged.
SELECT *
FROM staging_transactions
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY received_at, order_date, product_id, quantity, customer_id
) = 1
