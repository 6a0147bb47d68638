-- A stream that has caught up has stored the waterfall.
-- uses: mrr_waterfall
FROM mrr_waterfall
