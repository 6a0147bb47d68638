-- The preview's counts are those of the cohort matrix.
-- uses: cohort_retention
SELECT cohort_month, month_number, cohort_size AS approx_cohort_size,
    active_customers AS approx_active_customers, retention_pct AS approx_retention_pct
FROM cohort_retention
