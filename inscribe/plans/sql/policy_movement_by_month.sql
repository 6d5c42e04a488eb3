-- Policies per month, with one row for every month's end that a policy covers.
WITH
-- with latest_policy
-- with link
month AS (
    SELECT CAST(unnest(generate_series((SELECT date_trunc('month', min(start_date)) FROM link)::TIMESTAMP,
                                       TIMESTAMP '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
), in_force AS (
    SELECT DISTINCT l.policy_id, m.month
    FROM link l JOIN month m ON last_day(m.month) BETWEEN l.start_date AND coalesce(l.end_date, DATE '9999-12-31')
), both_ends AS (
    SELECT policy_id, month, max(closing) AS closing, max(opening) AS opening FROM (
        SELECT policy_id, month, 1 AS closing, 0 AS opening FROM in_force
        UNION ALL SELECT policy_id, CAST(month + INTERVAL 1 MONTH AS DATE), 0, 1 FROM in_force)
    WHERE month <= DATE '2026-12-01' GROUP BY policy_id, month
)
SELECT p.policy_type, b.month, CAST(sum(opening) AS BIGINT) AS opening,
       count(*) FILTER (closing > opening) AS started, count(*) FILTER (opening > closing) AS ended,
       CAST(sum(closing) AS BIGINT) AS closing, coalesce(sum(p.premium) FILTER (closing = 1), 0) AS closing_premium
FROM both_ends b JOIN latest_policy p USING (policy_id) GROUP BY p.policy_type, b.month
