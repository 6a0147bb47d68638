-- The feed's deliveries per UTC day.
-- uses: valid_deliveries
WITH received AS (
    SELECT *, make_timestamp(epoch_us(sent_at))::DATE AS sent_day,
        delivery_id IN (SELECT delivery_id FROM valid_deliveries) AS valid
    FROM billing_feed
)
SELECT sent_day, count(*) AS received, count(DISTINCT delivery_id) AS deliveries,
    count(DISTINCT delivery_id) FILTER (NOT valid) AS invalid_deliveries,
    count(DISTINCT delivery_id) FILTER (valid AND is_delete) AS deletes,
    count(DISTINCT delivery_id)
        FILTER (valid AND NOT is_delete AND last_day(start_date) < sent_day) AS backdated,
    (max(sent_day - start_date) FILTER (valid AND NOT is_delete))::INT AS max_lag_days
FROM received
GROUP BY ALL
