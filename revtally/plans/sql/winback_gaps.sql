-- Days from each cancellation to the next return, per month.
-- uses: known_events
WITH gaps AS (
    SELECT event_month AS cancel_month,
        (SELECT min(r.start_date) FROM known_events r WHERE r.customer_id = c.customer_id
            AND r.status = 'reactivation' AND r.start_date > c.start_date) - start_date AS gap
    FROM known_events c
    WHERE status = 'cancelled'
)
SELECT cancel_month, count(*) AS cancellations, count(gap) AS won_back,
    count(*) FILTER (gap <= 90) AS won_back_90d, median(gap)::DOUBLE AS median_gap_days
FROM gaps
GROUP BY ALL
