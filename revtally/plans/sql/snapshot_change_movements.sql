-- The movements between consecutive versions of a snapshot customer.
-- uses: snapshot_history
WITH versions AS (
    SELECT *,
        if(monthly_charges > 0 AND lower(trim(churn, ' ')) IS DISTINCT FROM 'yes',
            monthly_charges, 0)::DECIMAL(10, 2) AS amount
    FROM snapshot_history
)
SELECT v.customer_id, v.valid_from AS extracted_on,
    CASE
        WHEN v.amount = 0 THEN 'churn'
        WHEN p.amount > 0 THEN if(v.amount > p.amount, 'expansion', 'contraction')
        WHEN EXISTS (FROM versions e WHERE e.customer_id = v.customer_id
            AND e.version_no < v.version_no AND e.monthly_charges > 0) THEN 'reactivation'
        ELSE 'new'
    END AS mrr_type,
    v.amount AS mrr_amount,
    coalesce(p.amount, 0)::DECIMAL(10, 2) AS previous_mrr,
    (v.amount - previous_mrr)::DECIMAL(11, 2) AS mrr_delta
FROM versions v
LEFT JOIN versions p ON p.customer_id = v.customer_id AND p.version_no = v.version_no - 1
WHERE v.valid_from IS NOT NULL AND mrr_delta <> 0
