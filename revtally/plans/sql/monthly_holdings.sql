-- Each billing customer's latest event at every month's end.
-- uses: known_events
WITH calendar AS (
    SELECT customer_id, unnest(generate_series(
        min(event_month), (SELECT max(event_month) FROM known_events), to_months(1)
    ))::DATE AS mrr_month
    FROM known_events
    GROUP BY customer_id
)
SELECT customer_id, mrr_month, status <> 'cancelled' AS holds, plan_name, mrr_amount
FROM calendar JOIN known_events USING (customer_id)
WHERE event_month <= mrr_month
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id, mrr_month ORDER BY start_date DESC, subscription_id DESC)
