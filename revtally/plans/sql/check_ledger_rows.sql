-- The failures of the five row tests.
-- uses: check_churn_sign, check_new_has_previous, check_nonpositive_mrr
-- uses: check_expansion_sign, check_cancelled_end_date
SELECT 'churn_sign' AS test_name, * FROM check_churn_sign
UNION ALL SELECT 'new_has_previous', * FROM check_new_has_previous
UNION ALL SELECT 'nonpositive_mrr', * FROM check_nonpositive_mrr
UNION ALL SELECT 'expansion_sign', * FROM check_expansion_sign
UNION ALL SELECT 'cancelled_end_date', * FROM check_cancelled_end_date
