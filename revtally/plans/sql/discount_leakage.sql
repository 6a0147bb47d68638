-- The spans of each listed plan that are open at each month's end, against the list price.
-- uses: subscription_spans, known_events
WITH listed AS (FROM subscription_spans JOIN plan_prices USING (plan_name)),
calendar AS (
    SELECT plan_name, unnest(generate_series(
        date_trunc('month', min(valid_from)),
        (SELECT max(start_date) FROM known_events),
        to_months(1)
    ))::DATE AS mrr_month
    FROM listed
    GROUP BY plan_name
)
SELECT mrr_month, c.plan_name, count(customer_id) AS customers,
    count(*) FILTER (mrr_amount < list_price) AS discounted_customers,
    coalesce(sum(list_price), 0)::DECIMAL(18, 2) AS list_mrr,
    sum(if(mrr_amount < list_price, list_price - mrr_amount, 0))::DECIMAL(18, 2) AS discount_mrr,
    (100000 * (100 * discount_mrr)::BIGINT
        // nullif((100 * list_mrr)::BIGINT, 0) * 0.001)::DECIMAL(18, 2) AS leakage_pct
FROM calendar c
LEFT JOIN listed s ON s.plan_name = c.plan_name
    AND valid_from <= last_day(mrr_month) AND last_day(mrr_month) < coalesce(valid_to, 'infinity')
GROUP BY mrr_month, c.plan_name
