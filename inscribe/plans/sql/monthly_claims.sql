-- Silver claims per calendar month of the claim date.
WITH claims AS (
    SELECT policy_id,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS claim_date,
           regexp_replace(trim(claim_amount), '[$,]', '', 'g') AS s,
           CASE WHEN investigation_required IN ('Yes', 'Y', 'True', '1') THEN TRUE
                WHEN investigation_required IN ('No', 'N', 'False', '0') THEN FALSE END AS flag
    FROM raw_claims WHERE policy_id IS NOT NULL
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(s, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                   THEN TRY_CAST(trim(s, E' \t\n\r\f') AS DOUBLE) END AS amount
    FROM claims
)
SELECT CAST(date_trunc('month', claim_date) AS DATE) AS month, count(*) AS claims, sum(amount) AS amount_total,
       count(*) FILTER (WHERE flag) AS investigations, count(DISTINCT policy_id) AS distinct_policies
FROM parsed WHERE claim_date IS NOT NULL GROUP BY 1
