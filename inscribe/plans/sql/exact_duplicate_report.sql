-- Rows, distinct rows, repeated rows and the largest number of identical copies per raw feed.
WITH copies AS (
    SELECT 'raw_customers' AS table_name, c FROM (SELECT *, count(*) AS c FROM raw_customers GROUP BY ALL)
    UNION ALL SELECT 'raw_policies', c FROM (SELECT *, count(*) AS c FROM raw_policies GROUP BY ALL)
    UNION ALL SELECT 'raw_customer_policy_relation', c FROM (SELECT *, count(*) AS c FROM raw_customer_policy_relation GROUP BY ALL)
    UNION ALL SELECT 'raw_claims', c FROM (SELECT *, count(*) AS c FROM raw_claims GROUP BY ALL)
    UNION ALL SELECT 'raw_underwriting', c FROM (SELECT *, count(*) AS c FROM raw_underwriting GROUP BY ALL)
    UNION ALL SELECT 'raw_customer_identity', c FROM (SELECT *, count(*) AS c FROM raw_customer_identity GROUP BY ALL)
    UNION ALL SELECT 'raw_insurance_dataset', c FROM (SELECT *, count(*) AS c FROM raw_insurance_dataset GROUP BY ALL)
)
SELECT table_name, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS duplicate_rows, CAST(max(c) AS BIGINT) AS max_copies
FROM copies GROUP BY table_name
