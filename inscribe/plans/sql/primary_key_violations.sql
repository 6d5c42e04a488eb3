-- NULL or repeated values of each feed's declared key, with the number of distinct full rows among them.
WITH per_row AS (
    SELECT 'raw_customers' AS table_name, customer_id AS key_value, c
    FROM (SELECT *, count(*) AS c FROM raw_customers GROUP BY ALL)
    UNION ALL SELECT 'raw_policies', policy_id, c FROM (SELECT *, count(*) AS c FROM raw_policies GROUP BY ALL)
    UNION ALL SELECT 'raw_claims', claim_id, c FROM (SELECT *, count(*) AS c FROM raw_claims GROUP BY ALL)
    UNION ALL SELECT 'raw_customer_identity', CAST(id AS VARCHAR), c
    FROM (SELECT *, count(*) AS c FROM raw_customer_identity GROUP BY ALL)
    UNION ALL SELECT 'raw_insurance_dataset', CAST(id AS VARCHAR), c
    FROM (SELECT *, count(*) AS c FROM raw_insurance_dataset GROUP BY ALL)
)
SELECT table_name, key_value, CAST(sum(c) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM per_row
GROUP BY table_name, key_value
HAVING key_value IS NULL OR sum(c) > 1
