-- Upgrades per pair of plans.
WITH listed (price, plan) AS (
    VALUES (99, 'starter'), (299, 'pro'), (499, 'growth'), (799, 'enterprise')
)
SELECT coalesce(plan, 'other') AS from_plan, plan_name AS to_plan, count(*) AS upgrade_count,
    (1000 * (100 * sum(mrr_amount - previous_mrr))::BIGINT
        // nullif(100 * count(*), 0) * 0.001)::DECIMAL(18, 2) AS avg_mrr_uplift
FROM billing_events
LEFT JOIN listed ON price = previous_mrr
WHERE lower(status) = 'active' AND mrr_amount > previous_mrr
GROUP BY ALL
