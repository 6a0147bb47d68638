-- Each month's balances against those of a year before.
-- uses: monthly_balances
SELECT later.mrr_month, count(*) AS base_customers,
    sum(base.closing)::DECIMAL(18, 2) AS starting_mrr,
    sum(greatest(later.closing, 0))::DECIMAL(18, 2) AS ending_mrr,
    sum(least(base.closing, greatest(later.closing, 0)))::DECIMAL(18, 2) AS retained_mrr,
    (10000 * (100 * ending_mrr)::BIGINT
        // nullif((100 * starting_mrr)::BIGINT, 0) * 0.01)::DECIMAL(18, 1) AS nrr_pct,
    (10000 * (100 * retained_mrr)::BIGINT
        // nullif((100 * starting_mrr)::BIGINT, 0) * 0.01)::DECIMAL(18, 1) AS grr_pct
FROM monthly_balances base
JOIN monthly_balances later
    ON later.customer_id = base.customer_id AND later.mrr_month = base.mrr_month + to_months(12)
WHERE base.closing > 0
GROUP BY later.mrr_month
