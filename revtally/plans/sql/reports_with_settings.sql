-- The key figures if the snapshot starts in July 2019 on dearer plans, with twelve months of growth
-- projected six ahead, and the cohorts from April 2019.
-- uses: stage_billing_events, billing_active_months, snapshot_active_months
WITH paying AS (
    SELECT 'tel_' || trim(customer_id, ' ') AS id, monthly_charges AS mrr, tenure, churn,
        CASE lower(trim(contract, ' '))
            WHEN 'month-to-month' THEN 'pro'
            WHEN 'one year' THEN 'growth'
            WHEN 'two year' THEN 'enterprise_plus'
            ELSE 'starter'
        END AS plan_name
    FROM customer_snapshot
    WHERE monthly_charges > 0
),
ledger AS (
    SELECT customer_id, plan_name, data_source, mrr_type, mrr_delta, event_month,
        if(end_date IS NULL AND mrr_type NOT IN ('churn', 'unchanged'), mrr_amount, NULL) AS open_mrr
    FROM stage_billing_events
    UNION ALL
    SELECT id, plan_name, 'telco', 'new', mrr, DATE '2019-07-01', mrr FROM paying
    UNION ALL
    SELECT id, plan_name, 'telco', 'churn', -mrr,
        try((DATE '2019-07-01' + to_months(tenure))::DATE), NULL
    FROM paying
    WHERE lower(trim(churn, ' ')) = 'yes'
        AND 2019 + floor((6 + tenure::BIGINT) / 12) BETWEEN 1900 AND 9999
),
months AS (SELECT event_month, sum(mrr_delta) AS net FROM ledger GROUP BY ALL),
trend AS (
    SELECT (1000 * (100 * sum(net))::BIGINT // nullif(100 * count(net), 0) * 0.001)::DECIMAL(18, 2)
    FROM (FROM months ORDER BY event_month DESC LIMIT 12)
),
members AS (
    SELECT customer_id, min(event_month) AS cohort, count(*) OVER (PARTITION BY cohort) AS size
    FROM ledger
    WHERE mrr_type = 'new'
    GROUP BY customer_id
),
activity AS (
    FROM billing_active_months
    UNION
    SELECT customer_id, (active_month + to_months(6))::DATE FROM snapshot_active_months
)
SELECT * REPLACE (figure::DECIMAL(18, 2) AS figure)
FROM (
    SELECT 'mrr_waterfall', event_month, NULL::INT, NULL::VARCHAR, NULL::VARCHAR,
        sum(net) OVER (ORDER BY event_month)
    FROM months
    UNION ALL
    SELECT 'plan_revenue_mix', NULL, NULL, plan_name, data_source, sum(mrr_delta)
    FROM ledger
    WHERE mrr_type = 'new'
    GROUP BY plan_name, data_source
    UNION ALL
    SELECT 'arr_forecast', NULL, NULL, NULL, NULL, 12 * (sum(open_mrr) + 6 * (FROM trend))
    FROM ledger
    UNION ALL
    SELECT 'recent_cohort_retention', cohort, date_diff('month', cohort, active_month)::INT,
        NULL, NULL, (10000 * count(*) // size * 0.01)::DECIMAL(18, 1)
    FROM members JOIN activity USING (customer_id)
    WHERE cohort >= DATE '2019-04-01' AND active_month >= cohort
    GROUP BY cohort, active_month, size
) AS figures (report_name, report_month, month_number, plan_name, data_source, figure)
