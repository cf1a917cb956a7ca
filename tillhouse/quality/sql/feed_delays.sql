-- Per day of arrival: rows, late and early rows, and the median, 95th percentile and largest delay in seconds.
SELECT received_date, row_count, late_rows, early_rows,
       delays[(len(delays) + 1) // 2] AS median_delay,
       delays[(95 * len(delays) + 99) // 100] AS p95_delay,
       delays[-1] AS max_delay
FROM (
    SELECT CAST(received_at AS DATE) AS received_date,
           count(*) AS row_count,
           count(*) FILTER (delay > 86400) AS late_rows,
           count(*) FILTER (delay < 0) AS early_rows,
           list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays
    FROM (
        SELECT received_at, CAST(floor((epoch_us(received_at) - epoch_us(order_date)) / 1e6) AS BIGINT) AS delay
        FROM staging_transactions
    )
    GROUP BY ALL
)
