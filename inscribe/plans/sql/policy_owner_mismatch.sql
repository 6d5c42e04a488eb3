-- Linked policies whose owner is none of the customers linked to them.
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
), links AS (
    SELECT DISTINCT trim(customer_id) AS customer_id, trim(policy_id) AS policy_id FROM raw_customer_policy_relation
    WHERE trim(customer_id) IS NOT NULL AND trim(policy_id) IS NOT NULL
      AND CASE WHEN regexp_full_match(trim(start_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN CAST(try_strptime(trim(start_date), '%Y-%m-%d') AS DATE) END IS NOT NULL
      AND CASE WHEN regexp_full_match(trim(src_transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN CAST(try_strptime(trim(src_transaction_date), '%Y-%m-%d') AS DATE)
               WHEN regexp_full_match(trim(src_transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
               THEN CAST(try_strptime(trim(src_transaction_date), '%Y-%m-%d %H:%M:%S') AS DATE) END >= DATE '2024-01-01'
)
SELECT p.policy_id, p.customer_id AS owner_customer_id, count(*) AS linked_customers
FROM latest_policy p JOIN links l ON l.policy_id = p.policy_id
GROUP BY p.policy_id, p.customer_id
HAVING count(*) FILTER (WHERE l.customer_id = p.customer_id) = 0
