-- NULL share of every column of the five text feeds; alert above five percent.
WITH counts AS (
    SELECT 'raw_customers' AS table_name, column_name, rows, null_count FROM (
        SELECT count(*) AS rows,
               count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE name IS NULL) AS name,
               count(*) FILTER (WHERE dob IS NULL) AS dob, count(*) FILTER (WHERE dl_number IS NULL) AS dl_number,
               count(*) FILTER (WHERE aadhaar_number IS NULL) AS aadhaar_number, count(*) FILTER (WHERE age IS NULL) AS age,
               count(*) FILTER (WHERE door_no IS NULL) AS door_no, count(*) FILTER (WHERE street IS NULL) AS street,
               count(*) FILTER (WHERE city IS NULL) AS city, count(*) FILTER (WHERE state IS NULL) AS state,
               count(*) FILTER (WHERE country IS NULL) AS country, count(*) FILTER (WHERE credit_score IS NULL) AS credit_score,
               count(*) FILTER (WHERE risk_profile IS NULL) AS risk_profile,
               count(*) FILTER (WHERE claims_history IS NULL) AS claims_history,
               count(*) FILTER (WHERE src_transaction_date IS NULL) AS src_transaction_date,
               count(*) FILTER (WHERE received_at IS NULL) AS received_at
        FROM raw_customers
    ) UNPIVOT (null_count FOR column_name IN (customer_id, name, dob, dl_number, aadhaar_number, age, door_no, street,
               city, state, country, credit_score, risk_profile, claims_history, src_transaction_date, received_at))
    UNION ALL
    SELECT 'raw_policies', column_name, rows, null_count FROM (
        SELECT count(*) AS rows,
               count(*) FILTER (WHERE policy_id IS NULL) AS policy_id, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
               count(*) FILTER (WHERE policy_type IS NULL) AS policy_type, count(*) FILTER (WHERE premium IS NULL) AS premium,
               count(*) FILTER (WHERE coverage_amount IS NULL) AS coverage_amount, count(*) FILTER (WHERE status IS NULL) AS status,
               count(*) FILTER (WHERE src_transaction_date IS NULL) AS src_transaction_date,
               count(*) FILTER (WHERE received_at IS NULL) AS received_at
        FROM raw_policies
    ) UNPIVOT (null_count FOR column_name IN (policy_id, customer_id, policy_type, premium, coverage_amount, status,
               src_transaction_date, received_at))
    UNION ALL
    SELECT 'raw_customer_policy_relation', column_name, rows, null_count FROM (
        SELECT count(*) AS rows,
               count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE policy_id IS NULL) AS policy_id,
               count(*) FILTER (WHERE start_date IS NULL) AS start_date, count(*) FILTER (WHERE end_date IS NULL) AS end_date,
               count(*) FILTER (WHERE status IS NULL) AS status,
               count(*) FILTER (WHERE src_transaction_date IS NULL) AS src_transaction_date,
               count(*) FILTER (WHERE received_at IS NULL) AS received_at
        FROM raw_customer_policy_relation
    ) UNPIVOT (null_count FOR column_name IN (customer_id, policy_id, start_date, end_date, status, src_transaction_date,
               received_at))
    UNION ALL
    SELECT 'raw_claims', column_name, rows, null_count FROM (
        SELECT count(*) AS rows,
               count(*) FILTER (WHERE claim_id IS NULL) AS claim_id, count(*) FILTER (WHERE policy_id IS NULL) AS policy_id,
               count(*) FILTER (WHERE claim_amount IS NULL) AS claim_amount, count(*) FILTER (WHERE date IS NULL) AS date,
               count(*) FILTER (WHERE status IS NULL) AS status,
               count(*) FILTER (WHERE investigation_required IS NULL) AS investigation_required,
               count(*) FILTER (WHERE src_transaction_date IS NULL) AS src_transaction_date,
               count(*) FILTER (WHERE received_at IS NULL) AS received_at
        FROM raw_claims
    ) UNPIVOT (null_count FOR column_name IN (claim_id, policy_id, claim_amount, date, status, investigation_required,
               src_transaction_date, received_at))
    UNION ALL
    SELECT 'raw_underwriting', column_name, rows, null_count FROM (
        SELECT count(*) AS rows,
               count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE policy_id IS NULL) AS policy_id,
               count(*) FILTER (WHERE risk_score IS NULL) AS risk_score,
               count(*) FILTER (WHERE approval_status IS NULL) AS approval_status,
               count(*) FILTER (WHERE src_transaction_date IS NULL) AS src_transaction_date,
               count(*) FILTER (WHERE received_at IS NULL) AS received_at
        FROM raw_underwriting
    ) UNPIVOT (null_count FOR column_name IN (customer_id, policy_id, risk_score, approval_status, src_transaction_date,
               received_at))
)
SELECT table_name, column_name, rows, null_count, null_count / rows AS null_share,
       coalesce(null_count / rows > 0.05, FALSE) AS alert
FROM counts
