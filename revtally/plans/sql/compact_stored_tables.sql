-- The rows of the merged billing log and of its ledger, by month.
-- uses: merge_billing_feed, merged_ledger
SELECT table_name, date_trunc('month', start_date)::DATE AS event_month, count(*) AS stored_rows,
    count(DISTINCT subscription_id) AS event_ids, sum(mrr_amount)::DECIMAL(18, 2) AS total_amount
FROM (
    SELECT 'billing_events' AS table_name, * FROM merge_billing_feed
    UNION ALL BY NAME
    SELECT 'ledger' AS table_name, * FROM merged_ledger
)
GROUP BY ALL
