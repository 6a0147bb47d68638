-- Three readings of current MRR per source.
-- uses: unified_ledger
WITH customers AS (
    SELECT data_source, customer_id,
        coalesce(sum(mrr_amount) FILTER (mrr_type <> 'churn' AND end_date IS NULL), 0) AS unended,
        coalesce(sum(mrr_delta), 0) AS moved,
        last(if(mrr_type = 'churn', 0, mrr_amount)
            ORDER BY start_date, mrr_type = 'churn', subscription_id, mrr_amount) AS held
    FROM unified_ledger
    WHERE mrr_type <> 'unchanged'
    GROUP BY ALL
)
SELECT data_source, count(*) AS customers,
    sum(unended)::DECIMAL(18, 2) AS open_row_mrr,
    sum(moved)::DECIMAL(18, 2) AS ledger_mrr,
    sum(held)::DECIMAL(18, 2) AS latest_state_mrr,
    count(*) FILTER (moved <> held) AS drifting_customers
FROM customers
GROUP BY ALL
