-- Billing events and MRR per month and type.
-- uses: stage_billing_events
SELECT event_month, mrr_type, count(*) AS events,
    coalesce(sum(mrr_delta), 0)::DECIMAL(18, 2) AS movement_mrr
FROM stage_billing_events
GROUP BY ALL
