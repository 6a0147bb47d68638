-- One figure for each row of four reports, under the usual settings.
-- uses: mrr_waterfall, plan_revenue_mix, arr_forecast, recent_cohort_retention
SELECT * REPLACE (figure::DECIMAL(18, 2) AS figure)
FROM (
    SELECT 'mrr_waterfall', event_month, NULL::INT, NULL::VARCHAR, NULL::VARCHAR, cumulative_mrr
    FROM mrr_waterfall
    UNION ALL
    SELECT 'plan_revenue_mix', NULL, NULL, plan_name, data_source, total_new_mrr
    FROM plan_revenue_mix
    UNION ALL
    SELECT 'arr_forecast', NULL, NULL, NULL, NULL, projected_arr_90d FROM arr_forecast
    UNION ALL
    SELECT 'recent_cohort_retention', cohort_month, month_number, NULL, NULL, retention_pct
    FROM recent_cohort_retention
) AS figures (report_name, report_month, month_number, plan_name, data_source, figure)
