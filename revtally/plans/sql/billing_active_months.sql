-- Months with an event that keeps the customer on a plan.
SELECT customer_id, date_trunc('month', start_date)::DATE AS active_month
FROM billing_events
GROUP BY ALL
HAVING bool_or(lower(status) IN ('active', 'reactivation'))
