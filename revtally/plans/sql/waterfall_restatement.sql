-- Movements that differ once the feed is merged.
-- uses: movement_summary, stream_feed_upsert
SELECT event_month, mrr_type,
    coalesce(b.events, 0) AS events_before,
    coalesce(a.events, 0) AS events_after,
    coalesce(b.movement_mrr, 0)::DECIMAL(18, 2) AS mrr_before,
    coalesce(a.movement_mrr, 0)::DECIMAL(18, 2) AS mrr_after,
    (mrr_after - mrr_before)::DECIMAL(18, 2) AS restated_mrr
FROM movement_summary b FULL JOIN stream_feed_upsert a USING (event_month, mrr_type)
WHERE events_before <> events_after OR restated_mrr <> 0
