-- Input rows failing each validation rule of each silver job.
WITH cust AS (
    SELECT src_transaction_date AS s, customer_id, name, dob, credit_score, risk_profile,
           CASE WHEN regexp_full_match(trim(age), '[+-]?[0-9]+(\.[0-9]*)?')
                THEN TRY_CAST(regexp_extract(trim(age), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS age_i
    FROM raw_customers
), cust_rules AS (
    SELECT coalesce(d < DATE '2020-01-01', TRUE) AS src_cutoff, customer_id IS NULL AS customer_id_r, name IS NULL AS name_r,
           dob IS NULL AS dob_r, credit_score IS NULL AS credit_score_r, risk_profile IS NULL AS risk_profile_r,
           coalesce(age_i <= 0, TRUE) AS age_r
    FROM (SELECT *, CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s, '%Y-%m-%d') AS DATE)
                         WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                         THEN CAST(try_strptime(s, '%Y-%m-%d %H:%M:%S') AS DATE) END AS d FROM cust)
), ident AS (
    SELECT CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS doc FROM raw_customer_identity
), ident_rules AS (
    SELECT json_extract_string(doc, '$.customer_id') IS NULL AS customer_id_r,
           json_extract_string(doc, '$.aadhaar_number') IS NULL AS aadhaar_number_r,
           json_extract_string(doc, '$.dl_number') IS NULL AS dl_number_r
    FROM ident
), pol_rules AS (
    SELECT policy_id IS NULL AS policy_id_r, customer_id IS NULL AS customer_id_r, policy_type IS NULL AS policy_type_r
    FROM raw_policies
), rel AS (
    SELECT trim(customer_id) AS customer_id, trim(policy_id) AS policy_id,
           CASE WHEN regexp_full_match(trim(start_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(trim(start_date), '%Y-%m-%d') AS DATE) END AS start_date,
           CASE WHEN regexp_full_match(trim(src_transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(trim(src_transaction_date), '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(trim(src_transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime(trim(src_transaction_date), '%Y-%m-%d %H:%M:%S') AS DATE) END AS d
    FROM raw_customer_policy_relation
), rel_rules AS (
    SELECT customer_id, policy_id, start_date, coalesce(d < DATE '2024-01-01', TRUE) AS src_cutoff,
           customer_id IS NULL AS customer_id_r, policy_id IS NULL AS policy_id_r, start_date IS NULL AS start_date_r
    FROM rel
), claim_rules AS (
    SELECT policy_id IS NULL AS policy_id_r FROM raw_claims
), uw_rules AS (
    SELECT customer_id IS NULL AS customer_id_r, policy_id IS NULL AS policy_id_r,
           coalesce(CASE WHEN regexp_full_match(risk_score, '[0-9.]+') THEN TRY_CAST(risk_score AS DOUBLE) END <= 0, TRUE)
               AS risk_score_r,
           approval_status IS NULL AS approval_status_r,
           CASE WHEN regexp_full_match(src_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(src_transaction_date, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(src_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime(src_transaction_date, '%Y-%m-%d %H:%M:%S') AS DATE) END IS NULL AS src_r
    FROM raw_underwriting
), ds AS (
    SELECT trim(json_extract_string(doc, '$.age')) AS a, trim(json_extract_string(doc, '$.credit_score')) AS c,
           trim(json_extract_string(doc, '$.claims_history')) AS h
    FROM (SELECT CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS doc FROM raw_insurance_dataset)
), ds_ints AS (
    SELECT CASE WHEN regexp_full_match(a, '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(a, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS age,
           CASE WHEN regexp_full_match(c, '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(c, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS score,
           CASE WHEN regexp_full_match(h, '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(h, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS hist
    FROM ds
), ds_rules AS (
    SELECT coalesce(age <= 0, TRUE) AS age_r, NOT coalesce(score BETWEEN 300 AND 900, FALSE) AS credit_score_r,
           coalesce(hist < 0, TRUE) AS claims_history_r
    FROM ds_ints
)
SELECT job_name, rule, rows_failing, rows_in FROM (
    SELECT 'silver_customer' AS job_name, count(*) AS rows_in,
           count(*) FILTER (WHERE src_cutoff) AS src_cutoff, count(*) FILTER (WHERE customer_id_r) AS customer_id,
           count(*) FILTER (WHERE name_r) AS name, count(*) FILTER (WHERE dob_r) AS dob,
           count(*) FILTER (WHERE credit_score_r) AS credit_score, count(*) FILTER (WHERE risk_profile_r) AS risk_profile,
           count(*) FILTER (WHERE age_r) AS age
    FROM cust_rules
) UNPIVOT (rows_failing FOR rule IN (src_cutoff, customer_id, name, dob, credit_score, risk_profile, age))
UNION ALL
SELECT job_name, rule, rows_failing, rows_in FROM (
    SELECT 'silver_identity' AS job_name, count(*) AS rows_in, count(*) FILTER (WHERE customer_id_r) AS customer_id,
           count(*) FILTER (WHERE aadhaar_number_r) AS aadhaar_number, count(*) FILTER (WHERE dl_number_r) AS dl_number
    FROM ident_rules
) UNPIVOT (rows_failing FOR rule IN (customer_id, aadhaar_number, dl_number))
UNION ALL
SELECT job_name, rule, rows_failing, rows_in FROM (
    SELECT 'silver_policy' AS job_name, count(*) AS rows_in, count(*) FILTER (WHERE policy_id_r) AS policy_id,
           count(*) FILTER (WHERE customer_id_r) AS customer_id, count(*) FILTER (WHERE policy_type_r) AS policy_type
    FROM pol_rules
) UNPIVOT (rows_failing FOR rule IN (policy_id, customer_id, policy_type))
UNION ALL
SELECT job_name, rule, rows_failing, rows_in FROM (
    SELECT 'silver_relation' AS job_name, count(*) AS rows_in, count(*) FILTER (WHERE src_cutoff) AS src_cutoff,
           count(*) FILTER (WHERE customer_id_r) AS customer_id, count(*) FILTER (WHERE policy_id_r) AS policy_id,
           count(*) FILTER (WHERE start_date_r) AS start_date
    FROM rel_rules
) UNPIVOT (rows_failing FOR rule IN (src_cutoff, customer_id, policy_id, start_date))
UNION ALL
SELECT job_name, rule, rows_failing, rows_in FROM (
    SELECT 'silver_claim' AS job_name, count(*) AS rows_in, count(*) FILTER (WHERE policy_id_r) AS policy_id FROM claim_rules
) UNPIVOT (rows_failing FOR rule IN (policy_id))
UNION ALL
SELECT job_name, rule, rows_failing, rows_in FROM (
    SELECT 'silver_underwriting' AS job_name, count(*) AS rows_in, count(*) FILTER (WHERE customer_id_r) AS customer_id,
           count(*) FILTER (WHERE policy_id_r) AS policy_id, count(*) FILTER (WHERE risk_score_r) AS risk_score,
           count(*) FILTER (WHERE approval_status_r) AS approval_status,
           count(*) FILTER (WHERE src_r) AS src_transaction_date
    FROM uw_rules
) UNPIVOT (rows_failing FOR rule IN (customer_id, policy_id, risk_score, approval_status, src_transaction_date))
UNION ALL
SELECT job_name, rule, rows_failing, rows_in FROM (
    SELECT 'silver_insurance_dataset' AS job_name, count(*) AS rows_in, count(*) FILTER (WHERE age_r) AS age,
           count(*) FILTER (WHERE credit_score_r) AS credit_score, count(*) FILTER (WHERE claims_history_r) AS claims_history
    FROM ds_rules
) UNPIVOT (rows_failing FOR rule IN (age, credit_score, claims_history))
