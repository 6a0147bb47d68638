-- Monthly movements with the run rate and rates on opening MRR.
-- uses: running_movements
SELECT event_month, COLUMNS('_mrr$'), closing::DECIMAL(18, 2) AS cumulative_mrr,
    (12 * closing)::DECIMAL(18, 2) AS arr_run_rate,
    COLUMNS('_customers$'),
    (10000 * (100 * net_new_mrr)::BIGINT
        // nullif((100 * opening)::BIGINT, 0) * 0.01)::DECIMAL(18, 1) AS mrr_growth_pct,
    (10000 * (100 * expansion_mrr)::BIGINT
        // nullif((100 * opening)::BIGINT, 0) * 0.01)::DECIMAL(18, 1) AS expansion_rate_pct
FROM running_movements
