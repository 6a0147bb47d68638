-- Paying customers and their MRR per cohort and age.
-- uses: monthly_balances, customer_cohorts
WITH cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, mrr_month)::INT AS month_number,
        count(*) AS cohort_size,
        count(*) FILTER (closing > 0) AS paying_customers,
        sum(greatest(closing, 0))::DECIMAL(18, 2) AS cohort_mrr
    FROM monthly_balances JOIN customer_cohorts USING (customer_id)
    WHERE mrr_month >= cohort_month
    GROUP BY ALL
)
SELECT *,
    (10000 * paying_customers
        // nullif(cohort_size, 0) * 0.01)::DECIMAL(18, 1) AS retention_pct,
    (10000 * (100 * cohort_mrr)::BIGINT
        // nullif((100 * first(cohort_mrr) OVER ages)::BIGINT, 0) * 0.01)::DECIMAL(18, 1)
        AS revenue_retention_pct
FROM cells
WINDOW ages AS (PARTITION BY cohort_month ORDER BY month_number)
