-- The monthly series of each report date.
-- uses: weekly_billing_logs as billing_events, stage_billing_events
SELECT report_date, event_month, count(*) AS events,
    coalesce(sum(mrr_delta), 0)::DECIMAL(18, 2) AS net_new_mrr,
    (sum(coalesce(sum(mrr_delta), 0)) OVER (PARTITION BY report_date ORDER BY event_month))
        ::DECIMAL(18, 2) AS cumulative_mrr
FROM stage_billing_events
GROUP BY report_date, event_month
