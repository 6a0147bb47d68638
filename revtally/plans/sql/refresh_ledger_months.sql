-- Each month of the ledger before and after the feed.
-- uses: unified_ledger, merged_ledger
WITH differing AS (
    (FROM unified_ledger EXCEPT ALL FROM merged_ledger)
    UNION ALL (FROM merged_ledger EXCEPT ALL FROM unified_ledger)
)
SELECT event_month,
    count(*) FILTER (NOT merged) AS rows_before,
    count(*) FILTER (merged) AS rows_after,
    coalesce(sum(mrr_delta) FILTER (merged), 0)::DECIMAL(18, 2) AS net_mrr_after,
    event_month IN (SELECT event_month FROM differing) AS changed
FROM (SELECT *, false AS merged FROM unified_ledger UNION ALL SELECT *, true FROM merged_ledger)
GROUP BY event_month
