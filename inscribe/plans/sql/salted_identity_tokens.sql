-- Keyed SHA-256 tokens of identity numbers with spaces removed (example salt of the reference run).
WITH docs AS (
    SELECT id, CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS doc FROM raw_customer_identity
), f AS (
    SELECT id, json_extract_string(doc, '$.customer_id') AS customer_id,
           replace(json_extract_string(doc, '$.aadhaar_number'), ' ', '') AS a,
           replace(json_extract_string(doc, '$.dl_number'), ' ', '') AS d
    FROM docs
)
SELECT id, customer_id,
       CASE WHEN regexp_full_match(a, '[0-9]{12}') THEN sha256('test-salt-7f3a:' || a) END AS aadhaar_token,
       CASE WHEN regexp_full_match(d, '[0-9]+') THEN sha256('test-salt-7f3a:' || d) END AS dl_token
FROM f
