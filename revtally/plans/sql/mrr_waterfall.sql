-- Monthly movements with running MRR and churn against all earlier signups.
-- uses: running_movements
SELECT event_month, COLUMNS('_mrr$'), closing::DECIMAL(18, 2) AS cumulative_mrr,
    COLUMNS('_customers$'),
    (100000 * churned_customers
        // nullif(signups, 0) * 0.001)::DECIMAL(18, 2) AS logo_churn_pct
FROM running_movements
