-- The good lines of the transaction feed.
-- Uses: sources/filed_transactions
SELECT * EXCLUDE (file_name)
FROM filed_transactions
