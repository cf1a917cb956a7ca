-- Each customer's least valid row, with a standard gender.
SELECT *
FROM (
    SELECT customer_id,
           customer_name,
           CASE lower(trim(gender, ' ')) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' ELSE 'Unknown' END
               AS gender
    FROM staging_customers
    WHERE customer_id IS NOT NULL AND length(customer_name) <= 255
)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_name, gender) = 1
