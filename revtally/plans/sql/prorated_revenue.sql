-- Each plan's revenue from the days that its spans cover in each month.
-- uses: subscription_spans, known_events
WITH calendar AS (
    SELECT plan_name, unnest(generate_series(
        date_trunc('month', min(valid_from)),
        (SELECT max(start_date) FROM known_events),
        to_months(1)
    ))::DATE AS mrr_month
    FROM subscription_spans
    GROUP BY plan_name
),
covered AS (
    SELECT mrr_month, c.plan_name, mrr_amount, last_day(mrr_month) AS month_end,
        least(valid_to, month_end + 1) AS ended,
        greatest(ended - greatest(valid_from, mrr_month), 0) AS days
    FROM calendar c JOIN subscription_spans s ON s.plan_name IS NOT DISTINCT FROM c.plan_name
)
SELECT mrr_month, plan_name,
    sum(if(days > 0 AND ended > month_end, mrr_amount, 0))::DECIMAL(18, 2) AS closing_mrr,
    ((1000 * sum(mrr_amount * days))::BIGINT // day(month_end) * 0.001)::DECIMAL(18, 2)
        AS earned_revenue
FROM covered
GROUP BY mrr_month, month_end, plan_name
