-- Billing events as MRR movements, without renewals that change nothing.
WITH typed AS (
    SELECT *,
        date_trunc('month', start_date)::DATE AS event_month,
        CASE
            WHEN lower(status) = 'cancelled' THEN 'churn'
            WHEN lower(status) = 'reactivation' THEN 'reactivation'
            WHEN lower(status) <> 'active' THEN 'unchanged'
            WHEN previous_mrr IS NULL THEN 'new'
            WHEN mrr_amount > previous_mrr THEN 'expansion'
            WHEN mrr_amount < previous_mrr THEN 'contraction'
            ELSE 'no-op'
        END AS mrr_type
    FROM billing_events
)
SELECT *,
    CASE
        WHEN mrr_type IN ('new', 'reactivation') THEN mrr_amount
        WHEN mrr_type IN ('expansion', 'contraction') THEN mrr_amount - previous_mrr
        WHEN mrr_type = 'churn' THEN -previous_mrr
        ELSE 0
    END::DECIMAL(11, 2) AS mrr_delta,
    'stripe' AS data_source
FROM typed
WHERE mrr_type <> 'no-op'
