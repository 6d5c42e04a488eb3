-- States of each customer: one record per source date, neighbours with equal values merged.
WITH parsed AS (
    SELECT customer_id,
           array_to_string(list_transform(string_split(lower(trim(name)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS name,
           dob, age, door_no, street,
           array_to_string(list_transform(string_split(lower(trim(city)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS city,
           array_to_string(list_transform(string_split(lower(trim(state)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS "state",
           array_to_string(list_transform(string_split(lower(trim(country)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS country,
           credit_score, risk_profile, claims_history,
           CASE WHEN regexp_full_match(src_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(src_transaction_date, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(src_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime(src_transaction_date, '%Y-%m-%d %H:%M:%S') AS DATE) END AS src_transaction_date,
           received_at,
           sha256(concat_ws('||', customer_id, name, dob, dl_number, aadhaar_number)) AS record_hash_id,
           sha256(aadhaar_number) AS masked_aadhaar, sha256(dl_number) AS masked_dl,
           CASE WHEN regexp_full_match(trim(age), '[+-]?[0-9]+(\.[0-9]*)?')
                THEN TRY_CAST(regexp_extract(trim(age), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS age_i
    FROM raw_customers
), silver AS (
    SELECT * FROM parsed
    WHERE src_transaction_date >= DATE '2020-01-01' AND customer_id IS NOT NULL AND name IS NOT NULL AND dob IS NOT NULL
      AND credit_score IS NOT NULL AND risk_profile IS NOT NULL AND age_i > 0
), record AS (
    SELECT * FROM silver
    QUALIFY row_number() OVER (PARTITION BY customer_id, src_transaction_date ORDER BY
        name ASC NULLS LAST, dob ASC NULLS LAST, age ASC NULLS LAST, door_no ASC NULLS LAST,
        street ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, country ASC NULLS LAST,
        credit_score ASC NULLS LAST, risk_profile ASC NULLS LAST, claims_history ASC NULLS LAST,
        received_at ASC NULLS LAST, record_hash_id ASC NULLS LAST, masked_aadhaar ASC NULLS LAST,
        masked_dl ASC NULLS LAST) = 1
), compared AS (
    SELECT *, to_json([name, dob, age, door_no, street, city, "state",
                       country, credit_score, risk_profile, claims_history, masked_aadhaar, masked_dl]) AS state_values
    FROM record
), state AS (
    SELECT * FROM compared
    QUALIFY state_values IS DISTINCT FROM lag(state_values) OVER (PARTITION BY customer_id ORDER BY src_transaction_date)
)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, src_transaction_date AS valid_from,
       lead(src_transaction_date) OVER w AS valid_to, lead(src_transaction_date) OVER w IS NULL AS is_current,
       name, dob, age, door_no, street, city, "state", country,
       credit_score, risk_profile, claims_history, masked_aadhaar, masked_dl
FROM state WINDOW w AS (PARTITION BY customer_id ORDER BY src_transaction_date)
