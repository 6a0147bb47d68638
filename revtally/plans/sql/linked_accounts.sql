-- Everyone whom each customer reaches through shared names.
WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, nullif(lower(trim(customer_name, ' ')), '') AS name
    FROM billing_events
),
reached (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM uses
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r JOIN uses a ON a.customer_id = r.other_id JOIN uses b ON b.name = a.name
)
SELECT customer_id, min(other_id) AS company_id, count(*) AS company_accounts
FROM reached
GROUP BY ALL
