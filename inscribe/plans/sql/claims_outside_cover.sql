-- Claims on a day that no link of their policy covers, by listing every covered day up to the last claim.
WITH
-- with silver_claim
-- with link
covered AS (
    SELECT policy_id, start_date AS first_day, coalesce(end_date, DATE '9999-12-31') AS last_day
    FROM link WHERE end_date IS NULL OR end_date >= start_date
), outside AS (
    SELECT k.claim_id, k.policy_id, k.date, k.claim_amount FROM silver_claim k
    WHERE k.date IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM covered c WHERE c.policy_id = k.policy_id AND k.date BETWEEN c.first_day AND c.last_day)
), bounds AS (
    SELECT policy_id, min(first_day) AS first_day, max(last_day) AS last_day FROM covered GROUP BY policy_id
), nearest AS (
    SELECT o.policy_id, o.date, min(CASE WHEN o.date < c.first_day THEN date_diff('day', o.date, c.first_day)
                                         ELSE date_diff('day', c.last_day, o.date) END) AS days_outside
    FROM (SELECT DISTINCT policy_id, date FROM outside) o JOIN covered c USING (policy_id) GROUP BY o.policy_id, o.date
)
SELECT o.claim_id, o.policy_id, o.date, o.claim_amount,
       CASE WHEN b.policy_id IS NULL THEN 'no_cover' WHEN o.date < b.first_day THEN 'before_cover'
            WHEN o.date > b.last_day THEN 'after_cover' ELSE 'gap' END AS reason, n.days_outside
FROM outside o LEFT JOIN bounds b ON o.policy_id = b.policy_id
LEFT JOIN nearest n ON o.policy_id = n.policy_id AND o.date = n.date
