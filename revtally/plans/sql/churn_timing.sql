-- Cancellations by complete months since the first signup.
-- uses: unified_ledger, customer_cohorts
WITH tenures AS (
    SELECT date_diff('month', first_date, start_date)
        - (day(start_date) < day(first_date))::INT AS n
    FROM unified_ledger JOIN customer_cohorts USING (customer_id)
    WHERE mrr_type = 'churn'
)
SELECT
    CASE
        WHEN n <= 3 THEN '0-3 months'
        WHEN n <= 6 THEN '4-6 months'
        WHEN n <= 12 THEN '7-12 months'
        ELSE '12+ months'
    END AS tenure_at_churn,
    count(*) AS churned_customers,
    (10000 * count(*)
        // nullif((SELECT count(*) FROM tenures), 0) * 0.01)::DECIMAL(18, 1) AS pct_of_all_churned
FROM tenures
GROUP BY 1
