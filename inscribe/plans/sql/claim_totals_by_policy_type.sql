-- Claims, amounts and investigations per policy type and claim status.
WITH parsed AS (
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
    FROM parsed WHERE policy_id IS NOT NULL AND customer_id IS NOT NULL AND policy_type IS NOT NULL
), latest_policy AS (
    SELECT * FROM silver_policy
    QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY src_transaction_date DESC NULLS LAST,
        customer_id ASC NULLS LAST, policy_type ASC NULLS LAST, premium ASC NULLS LAST, coverage_amount ASC NULLS LAST,
        status ASC NULLS LAST, received_at ASC NULLS LAST, record_hash_id ASC NULLS LAST) = 1
), silver_claim AS (
    SELECT policy_id, status AS raw_status,
           array_to_string(list_transform(string_split(lower(trim(status)), ' '),
                                          lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS status,
           CASE WHEN regexp_full_match(regexp_replace(trim(claim_amount), '[$,]', '', 'g'),
                                       '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(regexp_replace(trim(claim_amount), '[$,]', '', 'g'), E' \t\n\r\f') AS DOUBLE)
                END AS claim_amount,
           CASE WHEN investigation_required IN ('Yes', 'Y', 'True', '1') THEN TRUE
                WHEN investigation_required IN ('No', 'N', 'False', '0') THEN FALSE END AS investigation_required
    FROM raw_claims WHERE policy_id IS NOT NULL
)
SELECT p.policy_type, k.status AS claim_status, count(*) AS claims, sum(k.claim_amount) AS amount_total,
       avg(k.claim_amount) AS amount_avg, count(*) FILTER (WHERE k.investigation_required) AS investigations
FROM silver_claim k LEFT JOIN latest_policy p ON k.policy_id = p.policy_id
GROUP BY p.policy_type, k.status
