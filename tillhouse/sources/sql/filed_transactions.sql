-- The good lines of the transaction feed, with the file that each came in.
-- Uses: sources/parsed_lines
SELECT numbers[1] AS order_id, ordered AS order_date, numbers[3] AS product_id,
       CAST(numbers[4] AS INTEGER) AS quantity, numbers[5] AS customer_id, file_name
FROM parsed_lines
WHERE feed = 'transactions_csv' AND reason IS NULL
