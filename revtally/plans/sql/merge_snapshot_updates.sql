-- Each customer's newest valid version.
-- uses: snapshot_states
SELECT * EXCLUDE (update_id, extracted_on)
FROM snapshot_states
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id ORDER BY extracted_on DESC NULLS LAST, update_id DESC)
