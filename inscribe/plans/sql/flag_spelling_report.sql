-- Every spelling of the investigation flag, what it parses to, and how often it occurs.
SELECT investigation_required AS raw_value,
       CASE WHEN investigation_required IN ('Yes', 'Y', 'True', '1') THEN TRUE
            WHEN investigation_required IN ('No', 'N', 'False', '0') THEN FALSE END AS parsed,
       count(*) AS occurrences
FROM raw_claims
GROUP BY investigation_required
