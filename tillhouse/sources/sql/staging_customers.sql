-- The good lines of the customer feed.
-- Uses: sources/parsed_lines
SELECT numbers[1] AS customer_id, fields[2] AS customer_name, fields[3] AS gender
FROM parsed_lines
WHERE feed = 'customers_csv' AND reason IS NULL
