-- Each plan's MRR from one month's end to the next.
-- uses: monthly_holdings
WITH steps AS (
    SELECT *,
        coalesce(lag(holds) OVER history, false) AS held,
        lag(plan_name) OVER history AS old_plan,
        lag(mrr_amount) OVER history AS old_amount
    FROM monthly_holdings
    WINDOW history AS (PARTITION BY customer_id ORDER BY mrr_month)
),
sides (mrr_month, plan_name, kind, opening, closing) AS (
    SELECT mrr_month, old_plan,
        if(NOT holds, 'left', if(plan_name IS DISTINCT FROM old_plan, 'out', 'stay')), old_amount, 0
    FROM steps WHERE held
    UNION ALL
    SELECT mrr_month, plan_name,
        if(NOT held, 'joined', if(plan_name IS DISTINCT FROM old_plan, 'in', 'stay')), 0, mrr_amount
    FROM steps WHERE holds
)
SELECT mrr_month, plan_name,
    sum(opening)::DECIMAL(18, 2) AS opening_mrr,
    sum(if(kind = 'joined', closing, 0))::DECIMAL(18, 2) AS joined_mrr,
    sum(if(kind = 'in', closing, 0))::DECIMAL(18, 2) AS moved_in_mrr,
    sum(if(kind = 'stay', closing - opening, 0))::DECIMAL(18, 2) AS repriced_mrr,
    sum(if(kind = 'out', -opening, 0))::DECIMAL(18, 2) AS moved_out_mrr,
    sum(if(kind = 'left', -opening, 0))::DECIMAL(18, 2) AS left_mrr,
    sum(closing)::DECIMAL(18, 2) AS closing_mrr
FROM sides
GROUP BY ALL
