-- Churn, charges and tenure per contract.
SELECT contract, count(*) AS total_customers,
    count(*) FILTER (lower(churn) = 'yes') AS churned,
    (10000 * churned // nullif(count(*), 0) * 0.01)::DECIMAL(18, 1) AS churn_rate_pct,
    (1000 * (100 * sum(monthly_charges))::BIGINT
        // nullif(100 * count(*), 0) * 0.001)::DECIMAL(18, 2) AS avg_monthly_charges,
    (100 * sum(tenure)::BIGINT
        // nullif(count(tenure), 0) * 0.01)::DECIMAL(18, 1) AS avg_tenure_months
FROM customer_snapshot
WHERE monthly_charges > 0
GROUP BY contract
