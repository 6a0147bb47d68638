-- A signup for each paying snapshot customer, and a cancellation for each who left.
WITH paying AS (
    SELECT *, trim(customer_id, ' ') AS id FROM customer_snapshot WHERE monthly_charges > 0
),
events AS (
    SELECT *, false AS leaves, DATE '2019-01-01' AS happened FROM paying
    UNION ALL
    SELECT *, true, try((DATE '2019-01-01' + to_months(tenure))::DATE) AS happened
    FROM paying
    WHERE lower(trim(churn, ' ')) = 'yes' AND 2019 + floor(tenure / 12) BETWEEN 1900 AND 9999
)
SELECT 't_' || id || if(leaves, '_churn', '_m001') AS subscription_id,
    'tel_' || id AS customer_id,
    'Telco_' || id AS customer_name,
    coalesce(MAP {'one year': 'pro', 'two year': 'enterprise'}[lower(trim(contract, ' '))],
        'starter') AS plan_name,
    monthly_charges::DECIMAL(10, 2) AS mrr_amount,
    if(leaves, monthly_charges, NULL)::DECIMAL(10, 2) AS previous_mrr,
    if(leaves, 'cancelled', 'active') AS status,
    happened AS start_date,
    if(leaves, happened, NULL) AS end_date,
    happened AS event_month,
    if(leaves, 'churn', 'new') AS mrr_type,
    if(leaves, -monthly_charges, monthly_charges)::DECIMAL(11, 2) AS mrr_delta,
    'telco' AS data_source
FROM events
