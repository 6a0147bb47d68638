-- Each year's growth from upgrades, and gains against losses.
-- uses: monthly_movements
WITH years AS (
    SELECT year(event_month)::INT AS event_year, coalesce(sum(COLUMNS('_mrr$')), 0)::DECIMAL(18, 2)
    FROM monthly_movements
    GROUP BY ALL
)
SELECT event_year, new_mrr, expansion_mrr, net_new_mrr,
    (10000 * (100 * expansion_mrr)::BIGINT
        // nullif((100 * net_new_mrr)::BIGINT, 0) * 0.01)::DECIMAL(18, 1) AS expansion_share_pct,
    (1000 * (100 * (new_mrr + expansion_mrr + reactivation_mrr))::BIGINT
        // nullif((100 * -(contraction_mrr + churned_mrr))::BIGINT, 0) * 0.001)::DECIMAL(18, 2)
        AS quick_ratio
FROM years
