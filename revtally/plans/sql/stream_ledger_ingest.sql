-- Each valid delivery with the movement that staging gives it.
-- uses: valid_deliveries as billing_events, stage_billing_events
SELECT delivery_id, d.sent_at, d.is_delete, d.subscription_id, d.customer_id,
    event_month, mrr_type, mrr_delta
FROM billing_events d
LEFT JOIN (FROM stage_billing_events WHERE NOT is_delete) USING (delivery_id)
