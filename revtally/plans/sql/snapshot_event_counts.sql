-- Staged snapshot events per type.
-- uses: stage_snapshot_events
SELECT mrr_type, count(*) AS total FROM stage_snapshot_events GROUP BY ALL
