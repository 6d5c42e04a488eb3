-- Latest silver customer record per customer id and the number of versions merged.
WITH
-- with current_customer
reported AS (
    SELECT customer_id, name, city, state, country, credit_score, risk_profile, src_transaction_date, versions
    FROM current_customer
)
SELECT * FROM reported
