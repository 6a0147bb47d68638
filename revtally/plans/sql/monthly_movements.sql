-- Each month's movement components and customer counts.
-- uses: unified_ledger
SELECT event_month,
    sum(if(mrr_type = 'new', mrr_delta, 0))::DECIMAL(18, 2) AS new_mrr,
    sum(if(mrr_type = 'expansion', mrr_delta, 0))::DECIMAL(18, 2) AS expansion_mrr,
    sum(if(mrr_type = 'reactivation', mrr_delta, 0))::DECIMAL(18, 2) AS reactivation_mrr,
    sum(if(mrr_type = 'contraction', mrr_delta, 0))::DECIMAL(18, 2) AS contraction_mrr,
    sum(if(mrr_type = 'churn', mrr_delta, 0))::DECIMAL(18, 2) AS churned_mrr,
    sum(mrr_delta)::DECIMAL(18, 2) AS net_new_mrr,
    count(DISTINCT customer_id) FILTER (mrr_type = 'new') AS new_customers,
    count(DISTINCT customer_id) FILTER (mrr_type = 'churn') AS churned_customers
FROM unified_ledger
GROUP BY ALL
