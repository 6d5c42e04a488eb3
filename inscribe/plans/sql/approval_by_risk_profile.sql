-- Underwriting outcomes per stated risk profile (trimmed, lower-cased) over the gold summary's rows.
WITH parsed AS (
    SELECT customer_id,
           array_to_string(list_transform(string_split(lower(trim(name)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS name,
           dob, age, door_no, street,
           array_to_string(list_transform(string_split(lower(trim(city)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS city,
           array_to_string(list_transform(string_split(lower(trim(state)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS state,
           array_to_string(list_transform(string_split(lower(trim(country)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS country,
           credit_score, risk_profile, claims_history,
           CASE WHEN regexp_full_match(src_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(src_transaction_date, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(src_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime(src_transaction_date, '%Y-%m-%d %H:%M:%S') AS DATE) END AS src_transaction_date,
           received_at,
           sha256(concat_ws('||', customer_id, name, dob, dl_number, aadhaar_number)) AS record_hash_id,
           sha256(aadhaar_number) AS masked_aadhaar, sha256(dl_number) AS masked_dl,
           CASE WHEN regexp_full_match(trim(age), '[+-]?[0-9]+(\.[0-9]*)?')
                THEN TRY_CAST(regexp_extract(trim(age), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS age_i
    FROM raw_customers
), silver AS (
    SELECT * FROM parsed
    WHERE src_transaction_date >= DATE '2020-01-01' AND customer_id IS NOT NULL AND name IS NOT NULL AND dob IS NOT NULL
      AND credit_score IS NOT NULL AND risk_profile IS NOT NULL AND age_i > 0
), latest_customer AS (
    SELECT customer_id,
           CASE WHEN regexp_full_match(trim(credit_score), '[+-]?[0-9]+(\.[0-9]*)?')
                THEN TRY_CAST(regexp_extract(trim(credit_score), '^([+-]?[0-9]+)', 1) AS INTEGER) END IS NULL AS missing
    FROM silver
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY src_transaction_date DESC NULLS LAST,
        name ASC NULLS LAST, dob ASC NULLS LAST, age ASC NULLS LAST, door_no ASC NULLS LAST, street ASC NULLS LAST,
        city ASC NULLS LAST, state ASC NULLS LAST, country ASC NULLS LAST, credit_score ASC NULLS LAST,
        risk_profile ASC NULLS LAST, claims_history ASC NULLS LAST, received_at ASC NULLS LAST,
        record_hash_id ASC NULLS LAST, masked_aadhaar ASC NULLS LAST, masked_dl ASC NULLS LAST) = 1
), pol_parsed AS (
    SELECT policy_id, customer_id, policy_type AS raw_type,
           array_to_string(list_transform(string_split(lower(trim(policy_type)), ' '),
                                          lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS policy_type,
           regexp_replace(premium, '[$,/A-Za-z]', '', 'g') AS p,
           regexp_replace(coverage_amount, '[$,/A-Za-z]', '', 'g') AS c,
           array_to_string(list_transform(string_split(lower(trim(status)), ' '),
                                          lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS status,
           CASE WHEN regexp_full_match(src_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(src_transaction_date, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(src_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime(src_transaction_date, '%Y-%m-%d %H:%M:%S') AS DATE) END AS src_transaction_date,
           received_at
    FROM raw_policies
), silver_policy AS (
    SELECT policy_id, customer_id, policy_type,
           CASE WHEN regexp_full_match(p, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(p, E' \t\n\r\f') AS DOUBLE) END AS premium,
           CASE WHEN regexp_full_match(c, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(c, E' \t\n\r\f') AS DOUBLE) END AS coverage_amount,
           status, src_transaction_date, received_at,
           sha256(concat_ws('||', policy_id, customer_id, raw_type)) AS record_hash_id
    FROM pol_parsed WHERE policy_id IS NOT NULL AND customer_id IS NOT NULL AND policy_type IS NOT NULL
), latest_policy AS (
    SELECT * FROM silver_policy
    QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY src_transaction_date DESC NULLS LAST,
        customer_id ASC NULLS LAST, policy_type ASC NULLS LAST, premium ASC NULLS LAST, coverage_amount ASC NULLS LAST,
        status ASC NULLS LAST, received_at ASC NULLS LAST, record_hash_id ASC NULLS LAST) = 1
), links AS (
    SELECT DISTINCT trim(customer_id) AS customer_id, trim(policy_id) AS policy_id FROM raw_customer_policy_relation
    WHERE trim(customer_id) IS NOT NULL AND trim(policy_id) IS NOT NULL
      AND CASE WHEN regexp_full_match(trim(start_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN CAST(try_strptime(trim(start_date), '%Y-%m-%d') AS DATE) END IS NOT NULL
      AND CASE WHEN regexp_full_match(trim(src_transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN CAST(try_strptime(trim(src_transaction_date), '%Y-%m-%d') AS DATE)
               WHEN regexp_full_match(trim(src_transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
               THEN CAST(try_strptime(trim(src_transaction_date), '%Y-%m-%d %H:%M:%S') AS DATE) END >= DATE '2024-01-01'
), profile AS (
    SELECT customer_id, risk_profile FROM silver
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY src_transaction_date DESC NULLS LAST,
        name ASC NULLS LAST, dob ASC NULLS LAST, age ASC NULLS LAST, door_no ASC NULLS LAST, street ASC NULLS LAST,
        city ASC NULLS LAST, state ASC NULLS LAST, country ASC NULLS LAST, credit_score ASC NULLS LAST,
        risk_profile ASC NULLS LAST, claims_history ASC NULLS LAST, received_at ASC NULLS LAST,
        record_hash_id ASC NULLS LAST, masked_aadhaar ASC NULLS LAST, masked_dl ASC NULLS LAST) = 1
), uw AS (
    SELECT customer_id, policy_id,
           CASE WHEN regexp_full_match(risk_score, '[0-9.]+') THEN TRY_CAST(risk_score AS DOUBLE) END AS score,
           array_to_string(list_transform(string_split(lower(trim(approval_status)), ' '),
                                          lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS approval_status,
           CASE WHEN regexp_full_match(src_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(src_transaction_date, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(src_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime(src_transaction_date, '%Y-%m-%d %H:%M:%S') AS DATE) END AS src,
           received_at, sha256(concat_ws('||', customer_id, policy_id, risk_score)) AS record_hash_id
    FROM raw_underwriting
), latest_uw AS (
    SELECT customer_id, policy_id, score, approval_status FROM uw
    WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL AND approval_status IS NOT NULL AND src IS NOT NULL
      AND score > 0
    QUALIFY row_number() OVER (PARTITION BY customer_id, policy_id ORDER BY src DESC NULLS LAST,
        score ASC NULLS LAST, approval_status ASC NULLS LAST, received_at ASC NULLS LAST,
        record_hash_id ASC NULLS LAST) = 1
), summary_rows AS (
    SELECT DISTINCT c.customer_id, p.policy_id
    FROM latest_customer c
    LEFT JOIN links l ON l.customer_id = c.customer_id
    LEFT JOIN latest_policy p ON p.policy_id = l.policy_id
), scored AS (
    SELECT lower(regexp_replace(f.risk_profile, '^\s+|\s+$', '', 'g')) AS risk_profile, u.approval_status,
           CASE WHEN u.score >= 0 THEN u.score END AS risk_score
    FROM summary_rows s
    JOIN profile f ON f.customer_id = s.customer_id
    JOIN latest_uw u ON u.customer_id = s.customer_id AND u.policy_id = s.policy_id
), grouped AS (
    SELECT risk_profile, approval_status, count(*) AS rows, avg(risk_score) AS avg_risk_score
    FROM scored GROUP BY risk_profile, approval_status
)
SELECT risk_profile, approval_status, rows, avg_risk_score,
       rows / sum(rows) OVER (PARTITION BY risk_profile) AS share
FROM grouped
