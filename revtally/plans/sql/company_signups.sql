-- Each month's signups by whether their company signed up in an earlier month.
-- uses: stage_billing_events, linked_accounts
WITH signups AS (
    SELECT *, event_month > min(event_month) OVER (PARTITION BY company_id) AS known
    FROM stage_billing_events JOIN linked_accounts USING (customer_id)
    WHERE mrr_type = 'new'
)
SELECT event_month,
    count(DISTINCT company_id) FILTER (NOT known) AS new_companies,
    sum(if(known, 0, mrr_delta))::DECIMAL(18, 2) AS new_company_mrr,
    count(DISTINCT company_id) FILTER (known) AS known_companies,
    sum(if(known, mrr_delta, 0))::DECIMAL(18, 2) AS known_company_mrr
FROM signups
GROUP BY ALL
