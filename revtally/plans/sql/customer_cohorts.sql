-- Each customer's first signup.
-- uses: unified_ledger
SELECT DISTINCT ON (customer_id) customer_id, start_date AS first_date, event_month AS cohort_month
FROM unified_ledger
WHERE mrr_type = 'new'
ORDER BY start_date
