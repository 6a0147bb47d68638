-- Losses per plan in the 28 days from each Monday.
-- uses: stage_billing_events
WITH windowed AS (
    SELECT *, date_trunc('week', start_date)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM stage_billing_events
    WHERE mrr_type IN ('churn', 'contraction')
)
SELECT window_start, plan_name,
    count(*) FILTER (mrr_type = 'churn') AS cancellations,
    count(*) FILTER (mrr_type = 'contraction') AS downgrades,
    (-coalesce(sum(mrr_delta), 0))::DECIMAL(18, 2) AS lost_mrr
FROM windowed
GROUP BY ALL
