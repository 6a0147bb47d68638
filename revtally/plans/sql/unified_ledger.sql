-- All movements of both sources.
-- uses: stage_billing_events, stage_snapshot_events
FROM stage_billing_events UNION ALL FROM stage_snapshot_events
