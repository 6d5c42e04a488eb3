-- Customers whose repaired score, risk profile or claims history differ from the dataset feed's latest profile.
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
    SELECT customer_id, risk_profile,
           coalesce(CASE WHEN regexp_full_match(trim(credit_score), '[+-]?[0-9]+(\.[0-9]*)?')
                         THEN TRY_CAST(regexp_extract(trim(credit_score), '^([+-]?[0-9]+)', 1) AS INTEGER) END, 650)
               AS credit_score,
           CASE WHEN regexp_full_match(trim(claims_history), '[+-]?[0-9]+(\.[0-9]*)?')
                THEN greatest(TRY_CAST(regexp_extract(trim(claims_history), '^([+-]?[0-9]+)', 1) AS INTEGER), 0) END
               AS claims_history
    FROM silver
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY src_transaction_date DESC NULLS LAST,
        name ASC NULLS LAST, dob ASC NULLS LAST, age ASC NULLS LAST, door_no ASC NULLS LAST, street ASC NULLS LAST,
        city ASC NULLS LAST, state ASC NULLS LAST, country ASC NULLS LAST, credit_score ASC NULLS LAST,
        risk_profile ASC NULLS LAST, claims_history ASC NULLS LAST, received_at ASC NULLS LAST,
        record_hash_id ASC NULLS LAST, masked_aadhaar ASC NULLS LAST, masked_dl ASC NULLS LAST) = 1
), ds_fields AS (
    SELECT id, trim(json_extract_string(doc, '$.customer_id')) AS customer_id,
           trim(json_extract_string(doc, '$.risk_profile')) AS risk_profile,
           trim(json_extract_string(doc, '$.src_transaction_date')) AS s,
           trim(json_extract_string(doc, '$.age')) AS a, trim(json_extract_string(doc, '$.credit_score')) AS c,
           trim(json_extract_string(doc, '$.claims_history')) AS h
    FROM (SELECT id, CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS doc
          FROM raw_insurance_dataset)
), ds_typed AS (
    SELECT id, customer_id, risk_profile,
           CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime(s, '%Y-%m-%d %H:%M:%S') AS DATE) END AS src,
           CASE WHEN regexp_full_match(a, '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(a, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS age,
           CASE WHEN regexp_full_match(c, '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(c, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS score,
           CASE WHEN regexp_full_match(h, '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(h, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS hist
    FROM ds_fields
), latest_dataset AS (
    SELECT customer_id, score AS ds_credit_score, risk_profile AS ds_risk_profile, hist AS ds_claims_history
    FROM ds_typed
    WHERE customer_id IS NOT NULL AND age > 0 AND score BETWEEN 300 AND 900 AND hist >= 0
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY src DESC NULLS LAST, id ASC) = 1
), compared AS (
    SELECT c.customer_id, c.credit_score, d.ds_credit_score, c.risk_profile, d.ds_risk_profile, c.claims_history,
           d.ds_claims_history,
           CAST((c.credit_score IS DISTINCT FROM d.ds_credit_score) AS INTEGER)
           + CAST((lower(trim(c.risk_profile)) IS DISTINCT FROM lower(trim(d.ds_risk_profile))) AS INTEGER)
           + CAST((c.claims_history IS DISTINCT FROM d.ds_claims_history) AS INTEGER) AS fields_differing
    FROM latest_customer c JOIN latest_dataset d ON c.customer_id = d.customer_id
)
SELECT * FROM compared WHERE fields_differing > 0
