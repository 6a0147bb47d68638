-- The waterfall of the merged ledger with the hand-typed entries that it accepts.
-- uses: merged_ledger, sound_entries
WITH booked AS (
    SELECT * REPLACE (lower(mrr_type) AS mrr_type)
    FROM (
        FROM merged_ledger
        UNION ALL
        FROM sound_entries ANTI JOIN merged_ledger USING (subscription_id)
    )
),
months AS (
    SELECT event_month,
        sum(if(mrr_type = 'new', mrr_delta, 0)) AS new_mrr,
        sum(if(mrr_type = 'expansion', mrr_delta, 0)) AS expansion_mrr,
        sum(if(mrr_type = 'reactivation', mrr_delta, 0)) AS reactivation_mrr,
        sum(if(mrr_type = 'contraction', mrr_delta, 0)) AS contraction_mrr,
        sum(if(mrr_type = 'churn', mrr_delta, 0)) AS churned_mrr,
        sum(mrr_delta) AS net_new_mrr,
        sum(net_new_mrr) OVER (ORDER BY event_month) AS cumulative_mrr,
        count(DISTINCT customer_id) FILTER (mrr_type = 'new') AS new_customers,
        count(DISTINCT customer_id) FILTER (mrr_type = 'churn') AS churned_customers,
        (sum(new_customers) OVER (ORDER BY event_month) - new_customers)::BIGINT AS signups
    FROM booked
    GROUP BY event_month
)
SELECT event_month, COLUMNS('_mrr$')::DECIMAL(18, 2), COLUMNS('_customers$'),
    (100000 * churned_customers
        // nullif(signups, 0) * 0.001)::DECIMAL(18, 2) AS logo_churn_pct
FROM months
