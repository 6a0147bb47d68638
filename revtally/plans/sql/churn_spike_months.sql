-- Each plan's monthly cancellations against the twelve months before.
WITH calendar AS (
    SELECT plan_name, unnest((
        SELECT generate_series(date_trunc('month', min(start_date)), max(start_date), to_months(1))
        FROM billing_events
    ))::DATE AS event_month
    FROM plan_prices
),
counts AS (
    SELECT c.plan_name, event_month, count(subscription_id) AS cancellations
    FROM calendar c
    LEFT JOIN (FROM billing_events WHERE lower(status) = 'cancelled') b
        ON b.plan_name = c.plan_name AND date_trunc('month', start_date) = event_month
    GROUP BY ALL
)
SELECT *,
    avg(cancellations) OVER baseline AS baseline_mean,
    (cancellations - baseline_mean) / nullif(stddev_samp(cancellations) OVER baseline, 0)
        AS z_score,
    coalesce(round(z_score, 12) > 3, false) AS is_spike
FROM counts
WINDOW baseline AS (
    PARTITION BY plan_name ORDER BY event_month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER baseline = 12
