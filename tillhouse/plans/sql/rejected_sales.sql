-- Each staged transaction that did not reach the narrow fact, with the reason.
-- Uses: model/judged_transactions
SELECT order_id, order_date, product_id, quantity, customer_id, received_at, reason
FROM judged_transactions
WHERE reason IS NOT NULL
