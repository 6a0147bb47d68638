-- The run rate of the open rows, projected three months ahead.
-- uses: unified_ledger, recent_growth
WITH today (mrr, growth) AS (
    SELECT sum(mrr_amount) FILTER (end_date IS NULL AND mrr_type NOT IN ('churn', 'unchanged')),
        (FROM recent_growth)
    FROM unified_ledger
)
SELECT mrr::DECIMAL(18, 2) AS current_mrr,
    (12 * mrr)::DECIMAL(18, 2) AS current_arr,
    growth AS avg_monthly_growth,
    (12 * (mrr + 3 * growth))::DECIMAL(18, 2) AS projected_arr_90d,
    (10000 * (100 * growth)::BIGINT
        // nullif((100 * mrr)::BIGINT, 0) * 0.01)::DECIMAL(18, 1) AS implied_annual_growth_pct
FROM today
