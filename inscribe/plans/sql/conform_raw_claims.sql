-- The claims feed in its declared raw types: claim date and source time typed, the rest text unchanged.
SELECT claim_id, policy_id, claim_amount,
       CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END AS date,
       status, investigation_required,
       CASE WHEN regexp_full_match(trim(src_transaction_date),
                                   '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
            THEN TRY_CAST(replace(trim(src_transaction_date), 'T', ' ') AS TIMESTAMP) END AS src_transaction_date
FROM raw_claims
