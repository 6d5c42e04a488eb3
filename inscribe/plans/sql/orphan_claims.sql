-- Claim policy ids matching no silver policy, with their rows and amount.
WITH claims AS (
    SELECT policy_id, regexp_replace(trim(claim_amount), '[$,]', '', 'g') AS s FROM raw_claims WHERE policy_id IS NOT NULL
), policies AS (
    SELECT DISTINCT policy_id FROM raw_policies
    WHERE policy_id IS NOT NULL AND customer_id IS NOT NULL AND policy_type IS NOT NULL
)
SELECT policy_id, count(*) AS claim_rows,
       sum(CASE WHEN regexp_full_match(s, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(s, E' \t\n\r\f') AS DOUBLE) END) AS claim_amount_total
FROM claims WHERE policy_id NOT IN (SELECT policy_id FROM policies)
GROUP BY policy_id
