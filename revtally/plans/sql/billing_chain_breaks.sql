-- Events that don't follow from the customer's preceding event.
-- uses: known_events
SELECT subscription_id, customer_id, start_date,
    CASE
        WHEN row_number() OVER history = 1
            THEN if(status = 'active' AND previous_mrr IS NULL, NULL, 'no_signup')
        WHEN status = 'active' AND previous_mrr IS NULL THEN 'repeated_signup'
        WHEN status = 'reactivation' AND lag(status) OVER history <> 'cancelled'
            THEN 'reactivated_while_paying'
        WHEN status <> 'reactivation' AND lag(status) OVER history = 'cancelled'
            THEN 'changed_after_cancellation'
        WHEN status <> 'reactivation' AND previous_mrr IS DISTINCT FROM lag(mrr_amount) OVER history
            THEN 'amount_gap'
    END AS problem,
    lag(subscription_id) OVER history AS preceding_id
FROM known_events
WINDOW history AS (PARTITION BY customer_id ORDER BY start_date, subscription_id)
QUALIFY problem IS NOT NULL
