-- Distinct date texts each silver job turns into NULL, per table and column.
WITH checked AS (
    SELECT 'raw_customers' AS table_name, 'src_transaction_date' AS column_name, src_transaction_date AS raw_value,
           src_transaction_date AS s, TRUE AS allow_time FROM raw_customers
    UNION ALL SELECT 'raw_policies', 'src_transaction_date', src_transaction_date, src_transaction_date, TRUE FROM raw_policies
    UNION ALL SELECT 'raw_customer_policy_relation', 'src_transaction_date', src_transaction_date, trim(src_transaction_date),
                     TRUE FROM raw_customer_policy_relation
    UNION ALL SELECT 'raw_customer_policy_relation', 'start_date', start_date, trim(start_date), FALSE
              FROM raw_customer_policy_relation
    UNION ALL SELECT 'raw_customer_policy_relation', 'end_date', end_date, trim(end_date), FALSE
              FROM raw_customer_policy_relation
    UNION ALL SELECT 'raw_claims', 'src_transaction_date', src_transaction_date, src_transaction_date, TRUE FROM raw_claims
    UNION ALL SELECT 'raw_claims', 'date', date, date, FALSE FROM raw_claims
    UNION ALL SELECT 'raw_underwriting', 'src_transaction_date', src_transaction_date, src_transaction_date, TRUE
              FROM raw_underwriting
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s, '%Y-%m-%d') AS DATE)
                   WHEN allow_time AND regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN CAST(try_strptime(s, '%Y-%m-%d %H:%M:%S') AS DATE) END AS d
    FROM checked
)
SELECT table_name, column_name, raw_value, count(*) AS occurrences
FROM parsed WHERE raw_value IS NOT NULL AND d IS NULL
GROUP BY table_name, column_name, raw_value
