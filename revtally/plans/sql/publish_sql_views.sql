-- The row counts of the nine published relations.
-- uses: stage_billing_events, stage_snapshot_events, unified_ledger
-- uses: mrr_waterfall, executive_summary, cohort_retention, arr_forecast
WITH relations (relation_name, row_count) AS (
    SELECT 'raw_stripe_events', count(*) FROM billing_events
    UNION ALL SELECT 'raw_telco_customers', count(*) FROM customer_snapshot
    UNION ALL SELECT 'stg_stripe_mrr_events', count(*) FROM stage_billing_events
    UNION ALL SELECT 'stg_telco_events', count(*) FROM stage_snapshot_events
    UNION ALL SELECT 'stg_mrr_unified', count(*) FROM unified_ledger
    UNION ALL SELECT 'mrr_waterfall', count(*) FROM mrr_waterfall
    UNION ALL SELECT 'executive_mrr_summary', count(*) FROM executive_summary
    UNION ALL SELECT 'cohort_retention', count(*) FROM cohort_retention
    UNION ALL SELECT 'arr_forecast', count(*) FROM arr_forecast
)
FROM relations
