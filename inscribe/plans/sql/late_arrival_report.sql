-- Rows of each text feed arriving more than 30 days after their source date.
WITH src AS (
    SELECT 'raw_customers' AS table_name, src_transaction_date AS s, received_at FROM raw_customers
    UNION ALL SELECT 'raw_policies', src_transaction_date, received_at FROM raw_policies
    UNION ALL SELECT 'raw_customer_policy_relation', trim(src_transaction_date), received_at FROM raw_customer_policy_relation
    UNION ALL SELECT 'raw_claims', src_transaction_date, received_at FROM raw_claims
    UNION ALL SELECT 'raw_underwriting', src_transaction_date, received_at FROM raw_underwriting
), lags AS (
    SELECT table_name,
           CAST(date_diff('day',
                CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s, '%Y-%m-%d') AS DATE)
                     WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN CAST(try_strptime(s, '%Y-%m-%d %H:%M:%S') AS DATE) END,
                CAST(timezone('UTC', received_at) AS DATE)) AS INTEGER) AS lag
    FROM src
)
SELECT table_name, count(lag) AS measured_rows, count(*) FILTER (WHERE lag > 30) AS late_rows,
       CASE WHEN count(lag) > 0 THEN (count(*) FILTER (WHERE lag > 30)) / count(lag) END AS late_share,
       max(lag) AS max_lag_days, count(*) FILTER (WHERE lag < 0) AS negative_lag_rows
FROM lags GROUP BY table_name
