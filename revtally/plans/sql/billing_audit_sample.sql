-- The twenty least digests of each month and type.
-- uses: stage_billing_events
SELECT subscription_id, customer_id, event_month, mrr_type, mrr_delta,
    count(*) OVER stratum AS stratum_events, least(stratum_events, 20) AS sampled_events
FROM stage_billing_events
WINDOW stratum AS (PARTITION BY event_month, mrr_type)
QUALIFY row_number() OVER (stratum ORDER BY sha256(subscription_id)) <= 20
