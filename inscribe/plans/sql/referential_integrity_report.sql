-- Per reference between silver tables: child rows, rows and distinct keys without a parent.
WITH cust AS (
    SELECT customer_id FROM (
        SELECT customer_id, name, dob, credit_score, risk_profile,
               CASE WHEN regexp_full_match(trim(age), '[+-]?[0-9]+(\.[0-9]*)?')
                    THEN TRY_CAST(regexp_extract(trim(age), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS age_i,
               CASE WHEN regexp_full_match(src_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN CAST(try_strptime(src_transaction_date, '%Y-%m-%d') AS DATE)
                    WHEN regexp_full_match(src_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN CAST(try_strptime(src_transaction_date, '%Y-%m-%d %H:%M:%S') AS DATE) END AS d
        FROM raw_customers)
    WHERE d >= DATE '2020-01-01' AND customer_id IS NOT NULL AND name IS NOT NULL AND dob IS NOT NULL
      AND credit_score IS NOT NULL AND risk_profile IS NOT NULL AND age_i > 0
), pol AS (
    SELECT policy_id, customer_id FROM raw_policies
    WHERE policy_id IS NOT NULL AND customer_id IS NOT NULL AND policy_type IS NOT NULL
), rel AS (
    SELECT DISTINCT customer_id, policy_id, start_date FROM (
        SELECT trim(customer_id) AS customer_id, trim(policy_id) AS policy_id,
               CASE WHEN regexp_full_match(trim(start_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN CAST(try_strptime(trim(start_date), '%Y-%m-%d') AS DATE) END AS start_date,
               CASE WHEN regexp_full_match(trim(src_transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN CAST(try_strptime(trim(src_transaction_date), '%Y-%m-%d') AS DATE)
                    WHEN regexp_full_match(trim(src_transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN CAST(try_strptime(trim(src_transaction_date), '%Y-%m-%d %H:%M:%S') AS DATE) END AS d
        FROM raw_customer_policy_relation)
    WHERE d >= DATE '2024-01-01' AND customer_id IS NOT NULL AND policy_id IS NOT NULL AND start_date IS NOT NULL
), claim AS (
    SELECT policy_id FROM raw_claims WHERE policy_id IS NOT NULL
), uw AS (
    SELECT customer_id, policy_id FROM raw_underwriting
    WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL AND approval_status IS NOT NULL
      AND CASE WHEN regexp_full_match(risk_score, '[0-9.]+') THEN TRY_CAST(risk_score AS DOUBLE) END > 0
      AND CASE WHEN regexp_full_match(src_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN CAST(try_strptime(src_transaction_date, '%Y-%m-%d') AS DATE)
               WHEN regexp_full_match(src_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
               THEN CAST(try_strptime(src_transaction_date, '%Y-%m-%d %H:%M:%S') AS DATE) END IS NOT NULL
), ident AS (
    SELECT json_extract_string(doc, '$.customer_id') AS customer_id FROM (
        SELECT CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS doc FROM raw_customer_identity)
    WHERE json_extract_string(doc, '$.customer_id') IS NOT NULL AND json_extract_string(doc, '$.aadhaar_number') IS NOT NULL
      AND json_extract_string(doc, '$.dl_number') IS NOT NULL
), ds AS (
    SELECT customer_id FROM (
        SELECT trim(json_extract_string(doc, '$.customer_id')) AS customer_id,
               trim(json_extract_string(doc, '$.age')) AS a, trim(json_extract_string(doc, '$.credit_score')) AS c,
               trim(json_extract_string(doc, '$.claims_history')) AS h
        FROM (SELECT CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS doc FROM raw_insurance_dataset))
    WHERE CASE WHEN regexp_full_match(a, '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(a, '^([+-]?[0-9]+)', 1) AS INTEGER) END > 0
      AND CASE WHEN regexp_full_match(c, '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(c, '^([+-]?[0-9]+)', 1) AS INTEGER) END
          BETWEEN 300 AND 900
      AND CASE WHEN regexp_full_match(h, '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(h, '^([+-]?[0-9]+)', 1) AS INTEGER) END >= 0
), children AS (
    SELECT 'relation_customer' AS reference, customer_id AS k1, '' AS k2,
           customer_id IN (SELECT customer_id FROM cust) AS found FROM rel
    UNION ALL SELECT 'relation_policy', policy_id, '', policy_id IN (SELECT policy_id FROM pol) FROM rel
    UNION ALL SELECT 'policy_customer', customer_id, '', customer_id IN (SELECT customer_id FROM cust) FROM pol
    UNION ALL SELECT 'claim_policy', policy_id, '', policy_id IN (SELECT policy_id FROM pol) FROM claim
    UNION ALL SELECT 'underwriting_link', customer_id, policy_id,
                     EXISTS (SELECT 1 FROM rel r WHERE r.customer_id = uw.customer_id AND r.policy_id = uw.policy_id) FROM uw
    UNION ALL SELECT 'identity_customer', customer_id, '', customer_id IN (SELECT customer_id FROM cust) FROM ident
    UNION ALL SELECT 'dataset_customer', customer_id, '', customer_id IN (SELECT customer_id FROM cust)
              FROM ds WHERE customer_id IS NOT NULL
)
SELECT reference, count(*) AS child_rows, count(*) FILTER (WHERE NOT found) AS unmatched_rows,
       count(DISTINCT CASE WHEN NOT found THEN k1 || chr(0) || k2 END) AS unmatched_keys
FROM children GROUP BY reference
