-- Every state that occurs, with its price and last month's customers.
-- uses: monthly_plan_states
SELECT from_state AS plan_state, coalesce(list_price, 0)::DECIMAL(10, 2) AS price,
    count(*) FILTER (to_state IS NULL) AS customers
FROM monthly_plan_states
LEFT JOIN plan_prices ON plan_name = from_state AND from_state NOT IN ('churned', 'other')
GROUP BY ALL
