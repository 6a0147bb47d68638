-- Signups per plan and source.
-- uses: unified_ledger
SELECT plan_name, data_source, count(DISTINCT customer_id) AS customers,
    (1000 * (100 * sum(mrr_amount))::BIGINT
        // nullif(100 * count(*), 0) * 0.001)::DECIMAL(18, 2) AS avg_mrr,
    sum(mrr_delta)::DECIMAL(18, 2) AS total_new_mrr
FROM unified_ledger
WHERE mrr_type = 'new'
GROUP BY ALL
