-- The ledger built from the merged billing log.
-- uses: merge_billing_feed as billing_events, unified_ledger
FROM unified_ledger
