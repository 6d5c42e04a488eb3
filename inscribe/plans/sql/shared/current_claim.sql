current_claim AS (
    SELECT * FROM silver_claim WHERE claim_id IS NULL
    UNION ALL
    (SELECT * FROM silver_claim WHERE claim_id IS NOT NULL
     QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY src_transaction_date DESC NULLS LAST,
         policy_id ASC NULLS LAST, claim_amount ASC NULLS LAST, date ASC NULLS LAST, status ASC NULLS LAST,
         investigation_required ASC NULLS LAST) = 1)
),
