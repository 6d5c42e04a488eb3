-- Distinct customer ids per combination of the three customer feeds.
WITH ids AS (
    SELECT trim(customer_id) AS cid, 1 AS c, 0 AS i, 0 AS d FROM raw_customers
    UNION ALL
    SELECT trim(CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN json_extract_string(data, '$.customer_id') END),
           0, 1, 0 FROM raw_customer_identity
    UNION ALL
    SELECT trim(CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN json_extract_string(data, '$.customer_id') END),
           0, 0, 1 FROM raw_insurance_dataset
), per_id AS (
    SELECT cid, max(c) = 1 AS in_customers, max(i) = 1 AS in_identity, max(d) = 1 AS in_dataset
    FROM ids WHERE cid IS NOT NULL GROUP BY cid
)
SELECT in_customers, in_identity, in_dataset, count(*) AS customers FROM per_id GROUP BY ALL
