-- The verdicts of the seven ledger tests.
-- uses: check_duplicate_new, check_churn_sign, check_new_has_previous, check_nonpositive_mrr
-- uses: check_expansion_sign, check_cancelled_end_date, check_duplicate_ids
WITH tests (test_no, failures) AS (
    SELECT 1, count(*) FROM check_duplicate_new
    UNION ALL SELECT 2, count(*) FROM check_churn_sign
    UNION ALL SELECT 3, count(*) FROM check_new_has_previous
    UNION ALL SELECT 4, count(*) FROM check_nonpositive_mrr
    UNION ALL SELECT 5, count(*) FROM check_expansion_sign
    UNION ALL SELECT 6, count(*) FROM check_cancelled_end_date
    UNION ALL SELECT 7, count(*) FROM check_duplicate_ids
)
SELECT *, failures = 0 AS passed FROM tests
