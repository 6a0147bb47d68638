-- Each valid delivery of the feed once.
SELECT DISTINCT *
FROM billing_feed
WHERE length(subscription_id) <= 50 AND (is_delete OR (
    length(customer_id) <= 50 AND length(status) <= 20
    AND mrr_amount IS NOT NULL AND start_date IS NOT NULL
    AND coalesce(length(customer_name), 0) <= 100 AND coalesce(length(plan_name), 0) <= 50))
