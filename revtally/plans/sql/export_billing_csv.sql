-- The billing log after a trip through CSV, which turns empty strings into nulls.
SELECT * REPLACE (
    nullif(subscription_id, '') AS subscription_id,
    nullif(customer_id, '') AS customer_id,
    nullif(customer_name, '') AS customer_name,
    nullif(plan_name, '') AS plan_name,
    nullif(status, '') AS status
)
FROM billing_events
