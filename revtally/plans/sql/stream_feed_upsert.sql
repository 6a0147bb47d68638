-- The movement summary of the merged billing log.
-- uses: merge_billing_feed as billing_events, movement_summary
FROM movement_summary
