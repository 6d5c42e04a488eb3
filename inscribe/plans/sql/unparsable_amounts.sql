-- Distinct money texts the silver jobs read as NULL, with their frequency.
WITH claims AS (
    SELECT claim_amount AS raw_value, regexp_replace(trim(claim_amount), '[$,]', '', 'g') AS s FROM raw_claims
), premiums AS (
    SELECT premium AS raw_value, regexp_replace(premium, '[$,/A-Za-z]', '', 'g') AS s FROM raw_policies
), coverages AS (
    SELECT coverage_amount AS raw_value, regexp_replace(coverage_amount, '[$,/A-Za-z]', '', 'g') AS s FROM raw_policies
), checked AS (
    SELECT 'raw_claims' AS table_name, 'claim_amount' AS column_name, raw_value, s FROM claims
    UNION ALL SELECT 'raw_policies', 'premium', raw_value, s FROM premiums
    UNION ALL SELECT 'raw_policies', 'coverage_amount', raw_value, s FROM coverages
)
SELECT table_name, column_name, raw_value, count(*) AS occurrences
FROM checked
WHERE raw_value IS NOT NULL
  AND NOT coalesce(regexp_full_match(s, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                   AND TRY_CAST(trim(s, E' \t\n\r\f') AS DOUBLE) IS NOT NULL, FALSE)
GROUP BY table_name, column_name, raw_value
