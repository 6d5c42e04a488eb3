silver_claim AS (
    SELECT claim_id, policy_id,
           CASE WHEN regexp_full_match(regexp_replace(trim(claim_amount), '[$,]', '', 'g'),
                                       '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(regexp_replace(trim(claim_amount), '[$,]', '', 'g'), E' \t\n\r\f') AS DOUBLE)
                END AS claim_amount,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
           array_to_string(list_transform(string_split(lower(trim(status)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS status,
           CASE WHEN investigation_required IN ('Yes', 'Y', 'True', '1') THEN TRUE
                WHEN investigation_required IN ('No', 'N', 'False', '0') THEN FALSE END AS investigation_required,
           CASE WHEN regexp_full_match(src_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(src_transaction_date, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(src_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime(src_transaction_date, '%Y-%m-%d %H:%M:%S') AS DATE) END AS src_transaction_date
    FROM raw_claims WHERE policy_id IS NOT NULL
),
