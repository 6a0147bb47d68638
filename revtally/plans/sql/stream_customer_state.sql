-- Each customer's latest event of known status.
-- uses: known_events
SELECT customer_id, subscription_id AS last_event_id, start_date AS last_date, plan_name,
    status <> 'cancelled' AS is_active,
    if(is_active, mrr_amount, 0)::DECIMAL(10, 2) AS current_mrr,
    count(*) OVER own AS events,
    count(*) FILTER (status = 'cancelled') OVER own AS cancellations
FROM known_events
WINDOW own AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (own ORDER BY start_date DESC, subscription_id DESC) = 1
