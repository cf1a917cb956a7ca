-- The data lines of the three CSV feeds, each with the list of its cleaned fields; null where a line is malformed.
WITH lines AS (
    SELECT feed, width, file_name, regexp_replace(line_text, '\r$', '') AS line_text
    FROM (
        SELECT 'customers_csv' AS feed, 3 AS width, * FROM customers_csv
        UNION ALL SELECT 'products_csv', 7, * FROM products_csv
        UNION ALL SELECT 'transactions_csv', 6, * FROM transactions_csv
    )
    WHERE line_no <> 1
),
split AS (
    SELECT *,
           CASE WHEN feed = 'customers_csv' THEN string_split(line_text, ',')
                WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN [
                    trim(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, ' ')
                    FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
                ]
           END AS texts
    FROM lines
    WHERE trim(line_text, ' ') <> ''
)
SELECT feed, file_name, line_text,
       CASE WHEN len(texts) = width THEN [nullif(nullif(t, ''), '\N') FOR t IN texts] END AS fields
FROM split
