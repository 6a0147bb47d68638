-- Raw events per kind, with the size and range of the whole log.
-- uses: stage_billing_events
SELECT if(lower(b.status) = 'active', coalesce(mrr_type, 'unchanged'), lower(b.status)) AS kind,
    count(*) AS events,
    (SELECT count(*) FROM billing_events) AS total_events,
    (SELECT count(DISTINCT customer_id) FROM billing_events) AS unique_customers,
    (SELECT min(start_date) FROM billing_events) AS first_date,
    (SELECT max(start_date) FROM billing_events) AS last_date
FROM billing_events b LEFT JOIN stage_billing_events USING (subscription_id)
GROUP BY kind
