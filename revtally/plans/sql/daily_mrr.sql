-- MRR and paying customers on every day.
-- uses: unified_ledger
WITH changes AS (
    SELECT customer_id, start_date, coalesce(sum(mrr_delta), 0) AS moved
    FROM unified_ledger
    GROUP BY ALL
),
paid_spans AS (
    SELECT start_date, coalesce(lead(start_date) OVER history, 'infinity') AS ended
    FROM changes
    WINDOW history AS (PARTITION BY customer_id ORDER BY start_date)
    QUALIFY sum(moved) OVER history > 0
),
daily AS (SELECT start_date, sum(moved) AS moved FROM changes GROUP BY ALL),
calendar AS (
    SELECT unnest(generate_series(min(start_date), max(start_date), to_days(1)))::DATE AS mrr_date
    FROM daily
)
SELECT mrr_date,
    sum(if(start_date = mrr_date, moved, 0))::DECIMAL(18, 2) AS net_new_mrr,
    sum(moved)::DECIMAL(18, 2) AS closing_mrr,
    sum(if(start_date > mrr_date - 30, moved, 0))::DECIMAL(18, 2) AS net_new_mrr_30d,
    (SELECT count(*) FROM paid_spans WHERE start_date <= mrr_date AND mrr_date < ended)
        AS paying_customers
FROM calendar JOIN daily ON start_date <= mrr_date
GROUP BY mrr_date
