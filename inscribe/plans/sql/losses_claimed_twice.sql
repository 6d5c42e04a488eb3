-- Current claims, rejected ones left out, that agree in policy, date and amount.
WITH
-- with silver_claim
-- with current_claim
payable AS (
    SELECT trim(policy_id) AS policy_id, date, claim_amount, claim_id FROM current_claim
    WHERE status IS NULL OR lower(trim(status, E' \t\n\r\f')) <> 'rejected'
)
SELECT policy_id, date, claim_amount, count(*) AS claims, count(*) - count(claim_id) AS claims_without_id,
       claim_amount * (count(*) - 1) AS excess_amount
FROM payable WHERE date IS NOT NULL AND claim_amount > 0
GROUP BY policy_id, date, claim_amount HAVING count(*) > 1
