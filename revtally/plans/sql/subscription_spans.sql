-- Runs of equal plan and price in each customer's daily states.
-- uses: known_events
WITH daily AS (
    SELECT *, (status = 'cancelled', plan_name, mrr_amount) AS state
    FROM known_events
    QUALIFY subscription_id = max(subscription_id) OVER (PARTITION BY customer_id, start_date)
),
numbered AS (
    SELECT *,
        row_number() OVER history
            - row_number() OVER (PARTITION BY customer_id, state ORDER BY start_date) AS run,
        lead(start_date) OVER history AS next_date,
        lead(if(status = 'cancelled', 'churn', 'change')) OVER history AS next_kind
    FROM daily
    WINDOW history AS (PARTITION BY customer_id ORDER BY start_date)
)
SELECT customer_id, min(start_date) AS valid_from, last(next_date ORDER BY start_date) AS valid_to,
    plan_name, mrr_amount, last(next_kind ORDER BY start_date) AS end_reason
FROM numbered
WHERE status <> 'cancelled'
GROUP BY customer_id, plan_name, mrr_amount, run
