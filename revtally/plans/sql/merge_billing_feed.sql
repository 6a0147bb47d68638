-- The billing log with each event's newest valid delivery applied.
-- uses: valid_deliveries
FROM billing_events ANTI JOIN valid_deliveries USING (subscription_id)
UNION ALL
SELECT * EXCLUDE (delivery_id, sent_at, is_delete)
FROM valid_deliveries
QUALIFY NOT is_delete
    AND row_number() OVER (PARTITION BY subscription_id ORDER BY sent_at DESC, delivery_id DESC) = 1
