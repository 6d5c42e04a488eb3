-- Known claims and amounts at each year's end, by picking every claim's latest version for every year.
WITH
-- with silver_claim
version AS (
    SELECT * FROM silver_claim WHERE claim_id IS NOT NULL AND src_transaction_date IS NOT NULL
), claim AS (
    SELECT claim_id, CAST(year(min(date)) AS INTEGER) AS claim_year FROM version GROUP BY claim_id HAVING year(min(date)) <= 2026
), grid AS (
    SELECT claim_year, CAST(unnest(generate_series(0, 2026 - claim_year)) AS INTEGER) AS development_year
    FROM (SELECT DISTINCT claim_year FROM claim)
), known AS (
    SELECT c.claim_year, g.development_year, v.claim_amount
    FROM claim c JOIN grid g USING (claim_year) JOIN version v USING (claim_id)
    WHERE year(v.src_transaction_date) <= c.claim_year + g.development_year
    QUALIFY row_number() OVER (PARTITION BY c.claim_id, g.development_year
                               ORDER BY v.src_transaction_date DESC, v.claim_amount ASC NULLS LAST) = 1
), total AS (
    SELECT g.claim_year, g.development_year, count(k.claim_year) AS claims, coalesce(sum(k.claim_amount), 0) AS claim_amount
    FROM grid g LEFT JOIN known k USING (claim_year, development_year) GROUP BY ALL
)
SELECT *, claim_amount / nullif(lag(claim_amount) OVER (PARTITION BY claim_year ORDER BY development_year), 0) AS growth
FROM total
