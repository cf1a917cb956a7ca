-- Every data line with its fields read as integers, its second field read as a time, and why it is refused, if at all.
-- Uses: sources/feed_fields
SELECT *,
       CASE WHEN fields IS NULL THEN 'malformed'
            WHEN feed = 'customers_csv' THEN CASE WHEN unreadable[1] THEN 'customer_id' END
            WHEN feed = 'products_csv' THEN
                CASE WHEN unreadable[1] THEN 'product_id'
                     WHEN unreadable[4] THEN 'supplier_id'
                     WHEN unreadable[6] THEN 'store_id'
                END
            WHEN unreadable[1] THEN 'order_id'
            WHEN fields[2] IS NOT NULL AND ordered IS NULL THEN 'order_date'
            WHEN unreadable[3] THEN 'product_id'
            WHEN fields[4] IS NOT NULL AND TRY_CAST(numbers[4] AS INTEGER) IS NULL THEN 'quantity'
            WHEN unreadable[5] THEN 'customer_id'
       END AS reason
FROM (
    SELECT *, [fields[i] IS NOT NULL AND numbers[i] IS NULL FOR i IN range(1, 8)] AS unreadable
    FROM (
        SELECT *,
               [CASE WHEN regexp_full_match(f, ' *[+-]?[0-9]+ *') THEN TRY_CAST(f AS BIGINT) END
                FOR f IN fields] AS numbers,
               CASE WHEN regexp_full_match(fields[2], '[0-9]{4}(-[0-9]{1,2}){2} [0-9]{1,2}(:[0-9]{1,2}){2}')
                         AND fields[2] NOT LIKE '0000%'
                    THEN try_strptime(fields[2], '%Y-%m-%d %H:%M:%S')
               END AS ordered
        FROM feed_fields
    )
)
