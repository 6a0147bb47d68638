-- The billing log as it was known on each report date.
-- uses: valid_deliveries
WITH reports AS (
    SELECT DISTINCT date_trunc('week', make_timestamp(epoch_us(sent_at)))::DATE + 7 AS report_date
    FROM billing_feed
),
versions AS (FROM valid_deliveries UNION ALL BY NAME FROM billing_events)
FROM versions
JOIN reports ON sent_at IS NULL OR make_timestamp(epoch_us(sent_at)) < report_date
QUALIFY is_delete IS NOT TRUE AND 1 = row_number() OVER (
    PARTITION BY report_date, subscription_id ORDER BY sent_at DESC NULLS LAST, delivery_id DESC)
