WITH silver_customers AS (
    SELECT customer_id,
           trim(array_to_string(list_transform(string_split(lower(first_name), ' '), lambda w: upper(w[1]) || w[2:]), ' '), ' ') AS first_name,
           trim(array_to_string(list_transform(string_split(lower(last_name), ' '), lambda w: upper(w[1]) || w[2:]), ' '), ' ') AS last_name,
           lower(trim(email, ' ')) AS email,
           regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
           signup_date, risk_segment, _source_file, _ingested_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY _ingested_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                     email DESC NULLS LAST, phone DESC NULLS LAST, signup_date DESC NULLS LAST,
                     risk_segment DESC NULLS LAST, _source_file DESC NULLS LAST) AS rn
        FROM bronze_customers)
    WHERE rn = 1
)
SELECT customer_id, first_name, last_name, email, phone, signup_date, risk_segment FROM silver_customers
