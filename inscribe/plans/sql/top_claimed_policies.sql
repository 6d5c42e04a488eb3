-- The 20 policy ids with most silver claims and their share of all claims.
WITH claims AS (SELECT policy_id FROM raw_claims WHERE policy_id IS NOT NULL),
per_policy AS (SELECT policy_id, count(*) AS claim_rows FROM claims GROUP BY policy_id)
SELECT CAST(row_number() OVER (ORDER BY claim_rows DESC, policy_id) AS INTEGER) AS rank, policy_id, claim_rows,
       claim_rows / (SELECT count(*) FROM claims) AS claim_share
FROM per_policy ORDER BY claim_rows DESC, policy_id LIMIT 20
