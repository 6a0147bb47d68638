-- Customers, events and MRR per source.
-- uses: unified_ledger
SELECT data_source, count(DISTINCT customer_id) AS unique_customers, count(*) AS total_events,
    sum(if(mrr_type = 'new', mrr_delta, 0))::DECIMAL(18, 2) AS new_mrr,
    sum(if(mrr_type = 'churn', mrr_delta, 0))::DECIMAL(18, 2) AS churned_mrr,
    sum(mrr_delta)::DECIMAL(18, 2) AS net_mrr_contribution
FROM unified_ledger
GROUP BY ALL
