-- The distinct hand-typed entries that keep the ledger's rules and share their id with no other.
WITH sound AS (
    SELECT DISTINCT *
    FROM manual_ledger
    WHERE length(subscription_id) <= 80 AND length(customer_id) <= 60
        AND coalesce(length(customer_name), 0) <= 110 AND coalesce(length(plan_name), 0) <= 50
        AND length(COLUMNS(['status', 'mrr_type', 'data_source'])) <= 20
        AND mrr_amount IS NOT NULL AND start_date IS NOT NULL
        AND event_month IS NOT NULL AND mrr_delta IS NOT NULL
)
FROM sound
QUALIFY count(*) OVER (PARTITION BY subscription_id) = 1
