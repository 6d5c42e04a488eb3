-- Valid dataset profiles whose source date is on or after the run date minus three days (2026-12-29).
WITH docs AS (
    SELECT id, CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS doc FROM raw_insurance_dataset
), f AS (
    SELECT id, trim(json_extract_string(doc, '$.customer_id')) AS customer_id,
           trim(json_extract_string(doc, '$.src_transaction_date')) AS s,
           trim(json_extract_string(doc, '$.age')) AS a, trim(json_extract_string(doc, '$.credit_score')) AS c,
           trim(json_extract_string(doc, '$.claims_history')) AS h
    FROM docs
), typed AS (
    SELECT id, customer_id,
           CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime(s, '%Y-%m-%d %H:%M:%S') AS DATE) END AS src_transaction_date,
           CASE WHEN regexp_full_match(a, '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(a, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS age,
           CASE WHEN regexp_full_match(c, '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(c, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS score,
           CASE WHEN regexp_full_match(h, '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(h, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS hist
    FROM f
)
SELECT id, customer_id, src_transaction_date FROM typed
WHERE age > 0 AND score BETWEEN 300 AND 900 AND hist >= 0 AND src_transaction_date >= DATE '2026-12-29'
