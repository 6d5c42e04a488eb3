-- Aadhaar numbers held by two or more customer ids across the three feeds, by hash only.
WITH docs AS (
    SELECT data FROM raw_customer_identity UNION ALL SELECT data FROM raw_insurance_dataset
), nums AS (
    SELECT trim(customer_id) AS cid, aadhaar_number AS a FROM raw_customers
    UNION ALL
    SELECT trim(json_extract_string(doc, '$.customer_id')), json_extract_string(doc, '$.aadhaar_number')
    FROM (SELECT CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS doc FROM docs)
), keyed AS (
    SELECT DISTINCT cid, replace(a, ' ', '') AS n FROM nums
    WHERE cid IS NOT NULL AND regexp_full_match(replace(a, ' ', ''), '[0-9]{12}')
)
SELECT sha256(n) AS aadhaar_hash, count(*) AS customer_count, list_sort(list(cid)) AS customer_ids
FROM keyed GROUP BY n HAVING count(*) >= 2
