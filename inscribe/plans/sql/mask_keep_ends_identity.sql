-- Identity numbers with their first and last two characters kept.
WITH docs AS (
    SELECT id, CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS doc FROM raw_customer_identity
), f AS (
    SELECT id, json_extract_string(doc, '$.customer_id') AS customer_id,
           json_extract_string(doc, '$.aadhaar_number') AS a, json_extract_string(doc, '$.dl_number') AS d
    FROM docs
)
SELECT id, customer_id,
       CASE WHEN length(a) = 12 THEN left(a, 2) || 'XXXXXX' || right(a, 2) ELSE a END AS aadhaar_ends_mask,
       CASE WHEN length(d) > 4 THEN left(d, 2) || 'XXXXXXX' || right(d, 2) ELSE d END AS dl_ends_mask
FROM f
