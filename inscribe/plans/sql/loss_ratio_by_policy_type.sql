-- Claims against earned premium per policy type and year, with one row for every covered day of a policy.
WITH
-- with silver_claim
-- with current_claim
-- with latest_policy
-- with link
covered_day AS (
    SELECT DISTINCT policy_id, CAST(unnest(generate_series(
        start_date, least(coalesce(end_date, DATE '2026-12-31'), DATE '2026-12-31'), INTERVAL 1 DAY)) AS DATE) AS day
    FROM link
), earned AS (
    SELECT p.policy_type, year(d.day) AS year, coalesce(sum(p.premium / CASE
               WHEN year(d.day) % 4 = 0 AND (year(d.day) % 100 <> 0 OR year(d.day) % 400 = 0) THEN 366 ELSE 365 END), 0) AS earned
    FROM covered_day d JOIN latest_policy p USING (policy_id) GROUP BY ALL
), claimed AS (
    SELECT p.policy_type, year(k.date) AS year, count(*) AS claims, coalesce(sum(k.claim_amount), 0) AS amount
    FROM current_claim k LEFT JOIN latest_policy p ON k.policy_id = p.policy_id
    WHERE k.status IS NULL OR lower(regexp_replace(k.status, '\s', '', 'g')) <> 'rejected' GROUP BY ALL
)
SELECT coalesce(e.policy_type, c.policy_type) AS policy_type, CAST(coalesce(e.year, c.year) AS INTEGER) AS year,
       coalesce(e.earned, 0) AS earned_premium, coalesce(c.claims, 0) AS claims, coalesce(c.amount, 0) AS claim_amount,
       CASE WHEN coalesce(e.earned, 0) <> 0 THEN coalesce(c.amount, 0) / e.earned END AS loss_ratio
FROM earned e FULL JOIN claimed c ON e.policy_type IS NOT DISTINCT FROM c.policy_type AND e.year IS NOT DISTINCT FROM c.year
