-- Billing events of a known status.
SELECT * REPLACE (lower(status) AS status), date_trunc('month', start_date)::DATE AS event_month
FROM billing_events
WHERE lower(status) IN ('active', 'cancelled', 'reactivation')
