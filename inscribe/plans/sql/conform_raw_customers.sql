-- The customer feed in its declared raw types; values that do not convert become NULL.
SELECT customer_id, name,
       CASE WHEN regexp_full_match(trim(dob), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(trim(dob), '%Y-%m-%d') AS DATE) END AS dob,
       CASE WHEN regexp_full_match(trim(dl_number), '[+-]?[0-9]+') THEN TRY_CAST(trim(dl_number) AS BIGINT) END AS dl_number,
       CASE WHEN regexp_full_match(trim(aadhaar_number), '[+-]?[0-9]+') THEN TRY_CAST(trim(aadhaar_number) AS BIGINT) END
           AS aadhaar_number,
       CASE WHEN regexp_full_match(trim(age), '[+-]?[0-9]+') THEN TRY_CAST(trim(age) AS INTEGER) END AS age,
       CASE WHEN regexp_full_match(trim(door_no), '[+-]?[0-9]+') THEN TRY_CAST(trim(door_no) AS INTEGER) END AS door_no,
       street, city, state, country,
       CASE WHEN regexp_full_match(trim(credit_score), '[+-]?[0-9]+') THEN TRY_CAST(trim(credit_score) AS INTEGER) END
           AS credit_score,
       risk_profile,
       CASE WHEN regexp_full_match(trim(claims_history), '[+-]?[0-9]+') THEN TRY_CAST(trim(claims_history) AS INTEGER) END
           AS claims_history,
       CASE WHEN regexp_full_match(trim(src_transaction_date),
                                   '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
            THEN TRY_CAST(replace(trim(src_transaction_date), 'T', ' ') AS TIMESTAMP) END AS src_transaction_date
FROM raw_customers
