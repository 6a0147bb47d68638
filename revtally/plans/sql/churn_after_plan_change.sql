-- Movements that a cancellation follows within 90 days.
-- uses: stage_billing_events
WITH outcomes AS (
    SELECT mrr_type, plan_name,
        EXISTS (FROM stage_billing_events c WHERE c.customer_id = m.customer_id
            AND c.mrr_type = 'churn' AND c.start_date - m.start_date BETWEEN 1 AND 90) AS followed
    FROM stage_billing_events m
    WHERE mrr_type NOT IN ('churn', 'unchanged')
        AND start_date + 90 <= (SELECT max(start_date) FROM stage_billing_events)
)
SELECT mrr_type, plan_name, count(*) AS events, count(*) FILTER (followed) AS followed_by_churn,
    (10000 * followed_by_churn // nullif(events, 0) * 0.01)::DECIMAL(18, 1) AS churn_90d_pct
FROM outcomes
GROUP BY mrr_type, plan_name
