-- Customers and MRR lost per source.
-- uses: unified_ledger
SELECT data_source,
    count(DISTINCT customer_id) FILTER (mrr_type = 'new') AS total_customers,
    count(DISTINCT customer_id) FILTER (mrr_type = 'churn') AS churned_customers,
    (10000 * churned_customers
        // nullif(total_customers, 0) * 0.01)::DECIMAL(18, 1) AS logo_churn_pct,
    abs(sum(if(mrr_type = 'churn', mrr_delta, 0)))::DECIMAL(18, 2) AS total_churned_mrr
FROM unified_ledger
GROUP BY data_source
