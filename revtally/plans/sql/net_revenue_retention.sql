-- What is left of each month's opening MRR.
-- uses: running_movements
SELECT event_month, opening::DECIMAL(18, 2) AS starting_mrr, expansion_mrr, contraction_mrr,
    churned_mrr AS churn_mrr,
    (10000 * (100 * (opening + expansion_mrr + contraction_mrr + churned_mrr))::BIGINT
        // nullif((100 * opening)::BIGINT, 0) * 0.01)::DECIMAL(18, 1) AS nrr_pct
FROM running_movements
WHERE opening IS NOT NULL
