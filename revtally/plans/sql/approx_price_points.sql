-- Pairs of plan and amount on at least 0.05% of the billed events.
SELECT plan_name, mrr_amount, count(*) AS approx_events
FROM billing_events
WHERE lower(status) IN ('active', 'reactivation') AND plan_name IS NOT NULL
GROUP BY plan_name, mrr_amount
QUALIFY 2000 * count(*) >= sum(count(*)) OVER ()
