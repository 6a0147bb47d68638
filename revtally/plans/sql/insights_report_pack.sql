-- The row counts of the eleven reports.
-- uses: ledger_census, source_contribution, mrr_waterfall, plan_revenue_mix, churn_comparison
-- uses: contract_churn, net_revenue_retention, upgrade_paths, churn_timing
-- uses: arr_forecast, recent_cohort_retention
WITH manifest (report_no, report_name, row_count) AS (
    SELECT 0, 'ledger_census', count(*) FROM ledger_census
    UNION ALL SELECT 1, 'source_contribution', count(*) FROM source_contribution
    UNION ALL SELECT 2, 'mrr_waterfall', count(*) FROM mrr_waterfall
    UNION ALL SELECT 3, 'plan_revenue_mix', count(*) FROM plan_revenue_mix
    UNION ALL SELECT 4, 'churn_comparison', count(*) FROM churn_comparison
    UNION ALL SELECT 5, 'contract_churn', count(*) FROM contract_churn
    UNION ALL SELECT 6, 'net_revenue_retention', count(*) FROM net_revenue_retention
    UNION ALL SELECT 7, 'upgrade_paths', count(*) FROM upgrade_paths
    UNION ALL SELECT 8, 'churn_timing', count(*) FROM churn_timing
    UNION ALL SELECT 9, 'arr_forecast', count(*) FROM arr_forecast
    UNION ALL SELECT 10, 'recent_cohort_retention', count(*) FROM recent_cohort_retention
)
FROM manifest
