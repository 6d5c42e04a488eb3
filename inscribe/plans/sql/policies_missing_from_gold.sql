-- Policy ids without a valid policy, link and customer, each condition looked up on its own.
WITH
-- with current_customer
-- with latest_policy
-- with link
id AS (
    SELECT DISTINCT policy_id FROM raw_policies WHERE policy_id IS NOT NULL
), in_gold AS (
    SELECT DISTINCT policy_id FROM link JOIN current_customer USING (customer_id) JOIN latest_policy USING (policy_id)
)
SELECT i.policy_id,
       CASE WHEN p.policy_id IS NULL THEN 'policy_rejected'
            WHEN i.policy_id NOT IN (SELECT trim(policy_id) FROM raw_customer_policy_relation WHERE policy_id IS NOT NULL) THEN 'no_link'
            WHEN i.policy_id NOT IN (SELECT policy_id FROM link) THEN 'link_rejected'
            WHEN i.policy_id IN (SELECT l.policy_id FROM link l JOIN raw_customers c ON l.customer_id = c.customer_id)
            THEN 'customer_rejected' ELSE 'customer_unknown' END AS reason, p.policy_type, p.premium
FROM id i LEFT JOIN latest_policy p ON i.policy_id = p.policy_id
WHERE i.policy_id NOT IN (SELECT policy_id FROM in_gold)
