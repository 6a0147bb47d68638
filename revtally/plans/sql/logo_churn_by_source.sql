-- Customers lost per source.
-- uses: churn_comparison
SELECT * EXCLUDE (total_churned_mrr) FROM churn_comparison
