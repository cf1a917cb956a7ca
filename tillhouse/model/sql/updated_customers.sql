-- Each customer's latest valid update, or their starting row.
-- Uses: model/customers
SELECT *
FROM (
    SELECT *, CAST(NULL AS TIMESTAMP) AS updated_at FROM customers
    UNION ALL
    SELECT customer_id,
           customer_name,
           CASE lower(trim(gender, ' ')) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' ELSE 'Unknown' END,
           received_at
    FROM customer_updates
    WHERE customer_id IS NOT NULL AND length(customer_name) <= 255
)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, customer_name, gender) = 1
