-- Kaplan-Meier curves per contract.
WITH customers AS (
    SELECT lower(trim(contract, ' ')) AS contract, tenure,
        lower(trim(churn, ' ')) = 'yes' AS has_left
    FROM customer_snapshot
    WHERE monthly_charges > 0 AND tenure >= 0
),
steps AS (
    SELECT contract, tenure,
        (SELECT count(*) FROM customers o
            WHERE o.contract IS NOT DISTINCT FROM c.contract AND o.tenure >= c.tenure) AS at_risk,
        count(*) FILTER (has_left) AS churned
    FROM customers c
    GROUP BY contract, tenure
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY contract ORDER BY tenure) AS survival
FROM steps
