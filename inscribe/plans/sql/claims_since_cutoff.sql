-- Silver claims with a source date on or after 2024-01-01.
WITH claims AS (
    SELECT claim_id IS NULL AS claim_id_generated, policy_id,
           regexp_replace(trim(claim_amount), '[$,]', '', 'g') AS s,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
           CASE WHEN investigation_required IN ('Yes', 'Y', 'True', '1') THEN TRUE
                WHEN investigation_required IN ('No', 'N', 'False', '0') THEN FALSE END AS investigation_required,
           CASE WHEN regexp_full_match(src_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(src_transaction_date, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(src_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime(src_transaction_date, '%Y-%m-%d %H:%M:%S') AS DATE) END AS src_transaction_date
    FROM raw_claims WHERE policy_id IS NOT NULL
)
SELECT claim_id_generated, policy_id,
       CASE WHEN regexp_full_match(s, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(trim(s, E' \t\n\r\f') AS DOUBLE) END AS claim_amount,
       date, investigation_required, src_transaction_date
FROM claims WHERE src_transaction_date >= DATE '2024-01-01'
