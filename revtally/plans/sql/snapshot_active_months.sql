-- Each paying snapshot customer's months of tenure.
SELECT 'tel_' || customer_id AS customer_id,
    (DATE '2019-01-01' + to_months(unnest(range(least(tenure, 73)))::INT))::DATE AS active_month
FROM customer_snapshot
WHERE monthly_charges > 0 AND tenure > 0
