-- The policy feed in its declared raw types: only the source time changes type.
SELECT policy_id, customer_id, policy_type, premium, coverage_amount, status,
       CASE WHEN regexp_full_match(trim(src_transaction_date),
                                   '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
            THEN TRY_CAST(replace(trim(src_transaction_date), 'T', ' ') AS TIMESTAMP) END AS src_transaction_date
FROM raw_policies
