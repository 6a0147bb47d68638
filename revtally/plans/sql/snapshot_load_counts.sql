-- Both load checks of snapshot staging.
-- uses: snapshot_load_count, snapshot_event_counts
SELECT 'after_signups' AS load_check, * FROM snapshot_load_count
UNION ALL
SELECT 'after_churns', * FROM snapshot_event_counts
