-- Movements that equal one with a lesser id; certain unless the account has several signups.
-- uses: stage_billing_events
WITH side_by_side AS (
    SELECT customer_id
    FROM stage_billing_events
    WHERE mrr_type = 'new'
    GROUP BY customer_id
    HAVING count(DISTINCT (start_date, plan_name, mrr_amount)) > 1
)
SELECT customer_id, subscription_id,
    min(subscription_id) OVER (
        PARTITION BY customer_id, start_date, mrr_type, plan_name, mrr_amount, previous_mrr
    ) AS first_id,
    start_date, mrr_type, plan_name, mrr_amount, previous_mrr,
    coalesce(mrr_delta, 0)::DECIMAL(18, 2) AS surplus_mrr,
    customer_id NOT IN (FROM side_by_side) AS is_certain
FROM stage_billing_events
QUALIFY subscription_id <> first_id
