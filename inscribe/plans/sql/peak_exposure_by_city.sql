-- Coverage at risk per city and day, with one row for every day that a policy covers someone in a city.
WITH
-- with current_customer
-- with latest_policy
-- with link
home AS (
    SELECT customer_id, nullif(trim(regexp_replace(lower(city), '[ \t]+', ' ', 'g')), '') AS city FROM current_customer
), held AS (
    SELECT DISTINCT h.city, l.policy_id, l.start_date, least(coalesce(l.end_date, DATE '2026-12-31'), DATE '2026-12-31') AS end_date
    FROM link l LEFT JOIN home h USING (customer_id)
), at_risk AS (
    SELECT DISTINCT city, policy_id, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day FROM held
), exposure AS (
    SELECT a.city, a.day, sum(coalesce(CAST(p.coverage_amount AS DECIMAL(28, 2)), 0)) AS exposure, count(*) AS policies
    FROM at_risk a JOIN latest_policy p USING (policy_id) GROUP BY a.city, a.day
)
SELECT city, CAST(exposure AS DOUBLE) AS peak_exposure, day AS peak_date, policies FROM exposure
QUALIFY row_number() OVER (PARTITION BY city ORDER BY exposure DESC, day) = 1
