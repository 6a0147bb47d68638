-- The cancellations derived from the snapshot.
-- uses: stage_snapshot_events
SELECT * FROM stage_snapshot_events WHERE mrr_type = 'churn'
