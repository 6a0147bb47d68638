-- Each customer's balances summed up.
-- uses: unified_ledger, monthly_balances
WITH churns AS (
    SELECT customer_id, count(*) FILTER (mrr_type = 'churn') AS churn_events
    FROM unified_ledger
    GROUP BY ALL
)
SELECT customer_id, min(mrr_month) AS first_month, churn_events,
    (count(*) FILTER (closing > 0))::INT AS paying_months,
    sum(greatest(closing, 0))::DECIMAL(18, 2) AS lifetime_revenue,
    max(closing)::DECIMAL(18, 2) AS peak_mrr,
    arg_max(closing, mrr_month)::DECIMAL(18, 2) AS current_mrr
FROM monthly_balances JOIN churns USING (customer_id)
GROUP BY ALL
