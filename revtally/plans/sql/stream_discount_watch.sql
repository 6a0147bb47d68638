-- Billed events below their plan's list price.
SELECT subscription_id, customer_id, start_date, plan_name, mrr_amount,
    (list_price - mrr_amount)::DECIMAL(11, 2) AS shortfall,
    (10000 * (100 * shortfall)::BIGINT
        // nullif((100 * list_price)::BIGINT, 0) * 0.01)::DECIMAL(18, 1) AS discount_pct
FROM billing_events JOIN plan_prices USING (plan_name)
WHERE lower(status) IN ('active', 'reactivation') AND shortfall > 0
