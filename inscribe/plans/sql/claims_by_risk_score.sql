-- Claims by the risk score in force on their day, with one as-of join of single claims.
WITH
-- with silver_claim
-- with current_claim
decision AS (
    SELECT policy_id, day, max(risk_score) AS risk_score FROM (
        SELECT customer_id, policy_id, approval_status,
               CASE WHEN regexp_full_match(risk_score, '[0-9.]+') THEN TRY_CAST(risk_score AS DOUBLE) END AS risk_score,
               CASE WHEN regexp_full_match(src_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(src_transaction_date, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(src_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime(src_transaction_date, '%Y-%m-%d %H:%M:%S') AS DATE) END AS day
        FROM raw_underwriting)
    WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL AND approval_status IS NOT NULL AND risk_score > 0
      AND day < DATE '2027-01-01'
    GROUP BY policy_id, day
), held AS (
    SELECT *, floor(risk_score / 10) * 10 AS band_start,
           date_diff('day', day, lead(day, 1, DATE '2027-01-01') OVER (PARTITION BY policy_id ORDER BY day)) AS days
    FROM decision
), claimed AS (
    SELECT h.band_start, count(*) AS claims, coalesce(sum(k.claim_amount), 0) AS amount
    FROM current_claim k ASOF JOIN held h ON k.policy_id = h.policy_id AND k.date >= h.day
    WHERE k.date < DATE '2027-01-01' GROUP BY h.band_start
), bands AS (
    SELECT band_start, count(*) AS decisions, CAST(sum(days) AS BIGINT) AS days_held FROM held GROUP BY band_start
)
SELECT b.band_start, b.decisions, b.days_held, coalesce(c.claims, 0) AS claims, coalesce(c.amount, 0) AS claim_amount,
       coalesce(c.claims, 0) * 365.0 / b.days_held AS claims_per_year
FROM bands b LEFT JOIN claimed c USING (band_start)
