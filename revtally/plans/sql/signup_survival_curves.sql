-- Kaplan-Meier curves of the billing customers per year of first signup.
-- uses: stage_billing_events
WITH signups AS (
    SELECT customer_id, min(start_date) AS joined
    FROM stage_billing_events
    WHERE mrr_type = 'new'
    GROUP BY ALL
),
outcomes AS (
    SELECT joined,
        (SELECT min(start_date) FROM stage_billing_events
            WHERE customer_id = s.customer_id AND mrr_type = 'churn'
                AND start_date >= joined) AS gone,
        (SELECT max(start_date) FROM stage_billing_events) AS log_end
    FROM signups s
),
customers AS (
    SELECT year(joined)::INT AS signup_year, gone, coalesce(gone, log_end) AS seen,
        (date_diff('month', joined, seen) - (day(seen) < day(joined))::INT)::INT AS tenure
    FROM outcomes
),
steps AS (
    SELECT signup_year, tenure,
        (SELECT count(*) FROM customers WHERE signup_year = c.signup_year AND tenure >= c.tenure)
            AS at_risk,
        count(gone) AS churned
    FROM customers c
    GROUP BY signup_year, tenure
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY signup_year ORDER BY tenure) AS survival
FROM steps
