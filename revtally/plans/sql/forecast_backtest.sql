-- The forecast from each past month beside what happened.
-- uses: monthly_movements
WITH monthly AS (SELECT event_month, coalesce(net_new_mrr, 0) AS net FROM monthly_movements),
origins AS (
    SELECT event_month AS origin_month,
        (SELECT sum(net) FROM monthly WHERE event_month <= m.event_month) AS mrr,
        (SELECT list(net ORDER BY event_month DESC)[:6] FROM monthly
            WHERE event_month <= m.event_month) AS recent,
        (SELECT sum(net) FROM monthly WHERE event_month <= m.event_month + to_months(3)) AS later
    FROM monthly m
    WHERE event_month + to_months(3) <= (SELECT max(event_month) FROM monthly)
)
SELECT origin_month,
    mrr::DECIMAL(18, 2) AS origin_mrr,
    (1000 * (100 * list_sum(recent))::BIGINT
        // nullif(100 * len(recent), 0) * 0.001)::DECIMAL(18, 2) AS avg_monthly_growth,
    (12 * (mrr + 3 * avg_monthly_growth))::DECIMAL(18, 2) AS projected_arr,
    (12 * later)::DECIMAL(18, 2) AS actual_arr,
    (100000 * (100 * (12 * (mrr + 3 * avg_monthly_growth - later)))::BIGINT
        // nullif((100 * 12 * later)::BIGINT, 0) * 0.001)::DECIMAL(18, 2) AS error_pct
FROM origins
