-- Runs of three or more movements at most 30 days apart.
-- uses: stage_billing_events
WITH gaps AS (
    SELECT *,
        start_date - lag(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) AS gap
    FROM stage_billing_events
    WHERE mrr_type <> 'unchanged'
),
runs AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY customer_id ORDER BY start_date) AS run
    FROM gaps
)
SELECT customer_id, min(start_date) AS first_date, max(start_date) AS last_date, count(*) AS events,
    coalesce(sum(mrr_delta), 0)::DECIMAL(18, 2) AS net_change,
    bool_or(mrr_type = 'churn') AS has_churn
FROM runs
GROUP BY customer_id, run
HAVING events >= 3
