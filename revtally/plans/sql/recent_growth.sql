-- The mean net new MRR of the latest six months with rows.
-- uses: monthly_movements
SELECT (1000 * (100 * sum(net_new_mrr))::BIGINT
    // nullif(100 * count(net_new_mrr), 0) * 0.001)::DECIMAL(18, 2) AS growth
FROM monthly_movements m
WHERE (SELECT count(*) FROM monthly_movements WHERE event_month > m.event_month) < 6
