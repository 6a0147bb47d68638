-- Every customer's balance in every month from their first to the ledger's last.
-- uses: unified_ledger
WITH changes AS (
    SELECT customer_id, event_month AS mrr_month, sum(mrr_delta) AS moved
    FROM unified_ledger
    GROUP BY ALL
),
calendar AS (
    SELECT customer_id,
        unnest(generate_series(min(mrr_month), (SELECT max(mrr_month) FROM changes), to_months(1)))
            ::DATE AS mrr_month
    FROM changes
    GROUP BY customer_id
)
SELECT customer_id, mrr_month,
    sum(coalesce(moved, 0)) OVER (PARTITION BY customer_id ORDER BY mrr_month) AS closing,
    closing - coalesce(moved, 0) AS opening
FROM calendar LEFT JOIN changes USING (customer_id, mrr_month)
