-- Monthly movements with the totals before and through each month.
-- uses: monthly_movements
SELECT *,
    (SELECT sum(net_new_mrr) FROM monthly_movements WHERE event_month < m.event_month) AS opening,
    (SELECT sum(net_new_mrr) FROM monthly_movements WHERE event_month <= m.event_month) AS closing,
    (SELECT sum(new_customers)::BIGINT FROM monthly_movements WHERE event_month < m.event_month)
        AS signups
FROM monthly_movements m
