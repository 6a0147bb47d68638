-- Active customers per cohort and age.
-- uses: customer_cohorts, billing_active_months, snapshot_active_months
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM customer_cohorts
)
SELECT cohort_month,
    date_diff('month', cohort_month, active_month)::INT AS month_number,
    cohort_size,
    count(*) AS active_customers,
    (10000 * count(*) // nullif(cohort_size, 0) * 0.01)::DECIMAL(18, 1) AS retention_pct
FROM (FROM billing_active_months UNION FROM snapshot_active_months)
JOIN members USING (customer_id)
WHERE month_number >= 0
GROUP BY cohort_month, month_number, cohort_size
