-- The cohort matrix from 2022 on.
-- uses: cohort_retention
FROM cohort_retention WHERE year(cohort_month) >= 2022
