-- Each billing customer's state in every month, and in the month after.
-- uses: monthly_holdings
WITH states AS (
    SELECT customer_id, mrr_month,
        if(NOT holds, 'churned', if(list_price IS NULL, 'other', plan_name)) AS from_state
    FROM monthly_holdings LEFT JOIN plan_prices USING (plan_name)
)
SELECT *, lead(from_state) OVER (PARTITION BY customer_id ORDER BY mrr_month) AS to_state
FROM states
