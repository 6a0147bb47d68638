-- The customer-months that open or close with a balance.
-- uses: monthly_balances
SELECT customer_id, mrr_month, opening::DECIMAL(18, 2) AS opening_mrr,
    (closing - opening)::DECIMAL(18, 2) AS net_change, closing::DECIMAL(18, 2) AS closing_mrr
FROM monthly_balances
WHERE opening <> 0 OR closing <> 0
