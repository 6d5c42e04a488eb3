-- Reopened claims per policy type, by pairing each closed version with the later open ones.
WITH
-- with silver_claim
-- with latest_policy
version AS (
    SELECT claim_id, policy_id, src_transaction_date AS day, lower(trim(regexp_replace(status, '\s+', ' ', 'g'))) AS status
    FROM silver_claim WHERE claim_id IS NOT NULL AND src_transaction_date IS NOT NULL
), claim AS (
    SELECT claim_id, policy_id FROM version
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY day DESC, policy_id) = 1
), reopened AS (
    SELECT DISTINCT a.claim_id FROM version a JOIN version b ON a.claim_id = b.claim_id AND b.day > a.day
    WHERE a.status IN ('settled', 'closed') AND b.status IN ('pending', 'under review')
)
SELECT p.policy_type, count(*) AS claims, count(r.claim_id) AS reopened_claims, count(r.claim_id) / count(*) AS reopened_share
FROM claim c LEFT JOIN latest_policy p ON c.policy_id = p.policy_id LEFT JOIN reopened r ON c.claim_id = r.claim_id
GROUP BY p.policy_type
