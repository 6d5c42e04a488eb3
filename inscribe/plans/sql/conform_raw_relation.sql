-- The customer-policy link feed in its declared raw types: start, end and source time typed.
SELECT customer_id, policy_id,
       CASE WHEN regexp_full_match(trim(start_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(trim(start_date), '%Y-%m-%d') AS DATE) END AS start_date,
       CASE WHEN regexp_full_match(trim(end_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(trim(end_date), '%Y-%m-%d') AS DATE) END AS end_date,
       status,
       CASE WHEN regexp_full_match(trim(src_transaction_date),
                                   '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
            THEN TRY_CAST(replace(trim(src_transaction_date), 'T', ' ') AS TIMESTAMP) END AS src_transaction_date
FROM raw_customer_policy_relation
