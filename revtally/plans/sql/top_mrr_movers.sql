-- Each month's ten largest gainers and losers.
-- uses: unified_ledger
WITH movers AS (
    SELECT event_month, customer_id, sum(mrr_delta) AS moved
    FROM unified_ledger
    GROUP BY ALL
    HAVING moved <> 0
)
SELECT event_month, if(moved > 0, 'gain', 'loss') AS direction,
    (row_number() OVER (side ORDER BY abs(moved) DESC, customer_id))::INT AS place,
    customer_id, moved::DECIMAL(18, 2) AS net_change,
    (100000 * (100 * moved)::BIGINT
        // nullif((100 * sum(moved) OVER side)::BIGINT, 0) * 0.001)::DECIMAL(18, 2) AS share_pct
FROM movers
WINDOW side AS (PARTITION BY event_month, moved > 0)
QUALIFY place <= 10
