-- Deduplicated customer-policy links whose end date falls before their start date.
WITH parsed AS (
    SELECT trim(customer_id) AS customer_id, trim(policy_id) AS policy_id,
           CASE WHEN regexp_full_match(trim(start_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(trim(start_date), '%Y-%m-%d') AS DATE) END AS start_date,
           CASE WHEN regexp_full_match(trim(end_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(trim(end_date), '%Y-%m-%d') AS DATE) END AS end_date,
           upper(trim(status)) AS status,
           CASE WHEN regexp_full_match(trim(src_transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(trim(src_transaction_date), '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(trim(src_transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime(trim(src_transaction_date), '%Y-%m-%d %H:%M:%S') AS DATE) END AS src,
           coalesce(received_at, TIMESTAMPTZ '2027-01-01 00:00:00+00') AS received_at
    FROM raw_customer_policy_relation
), links AS (
    SELECT * FROM parsed
    WHERE src >= DATE '2024-01-01' AND customer_id IS NOT NULL AND policy_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, policy_id, start_date ORDER BY src DESC NULLS LAST,
        end_date ASC NULLS LAST, status ASC NULLS LAST, received_at ASC NULLS LAST) = 1
)
SELECT customer_id, policy_id, start_date, end_date, CAST(date_diff('day', start_date, end_date) AS INTEGER) AS duration_days
FROM links WHERE end_date < start_date
