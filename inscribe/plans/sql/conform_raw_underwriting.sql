-- The underwriting feed in its declared raw types: integer risk score and typed source time.
SELECT customer_id, policy_id,
       CASE WHEN regexp_full_match(trim(risk_score), '[+-]?[0-9]+') THEN TRY_CAST(trim(risk_score) AS INTEGER) END
           AS risk_score,
       approval_status,
       CASE WHEN regexp_full_match(trim(src_transaction_date),
                                   '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
            THEN TRY_CAST(replace(trim(src_transaction_date), 'T', ' ') AS TIMESTAMP) END AS src_transaction_date
FROM raw_underwriting
