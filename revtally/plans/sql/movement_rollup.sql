-- Movements for all sixteen combinations of period, source and plan.
-- uses: unified_ledger
WITH periods AS (
    SELECT *, unnest([strftime(event_month, '%Y-%m'),
        strftime(event_month, '%Y-Q') || quarter(event_month),
        strftime(event_month, '%Y'), 'all']) AS period
    FROM unified_ledger
)
SELECT period, coalesce(periods.data_source, 'all') AS data_source,
    grouping(plan_name) = 1 AS all_plans, plan_name,
    count(*) AS events, count(DISTINCT customer_id) AS customers,
    coalesce(sum(mrr_delta) FILTER (mrr_type IN ('new', 'expansion', 'reactivation')), 0)
        ::DECIMAL(18, 2) AS gained_mrr,
    coalesce(sum(mrr_delta) FILTER (mrr_type IN ('contraction', 'churn')), 0)
        ::DECIMAL(18, 2) AS lost_mrr,
    (gained_mrr + lost_mrr)::DECIMAL(18, 2) AS net_new_mrr
FROM periods
GROUP BY period, CUBE (periods.data_source, plan_name)
