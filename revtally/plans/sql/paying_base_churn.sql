-- The monthly bridge of paying customers.
-- uses: monthly_balances
SELECT mrr_month,
    count(*) FILTER (opening > 0) AS opening_customers,
    count(*) FILTER (opening <= 0 AND closing > 0) AS gained_customers,
    count(*) FILTER (opening > 0 AND closing <= 0) AS lost_customers,
    count(*) FILTER (closing > 0) AS closing_customers,
    (100000 * lost_customers
        // nullif(opening_customers, 0) * 0.001)::DECIMAL(18, 2) AS logo_churn_pct,
    (1000 * (100 * sum(greatest(closing, 0)))::BIGINT
        // nullif(100 * closing_customers, 0) * 0.001)::DECIMAL(18, 2) AS avg_mrr_per_customer
FROM monthly_balances
GROUP BY mrr_month
