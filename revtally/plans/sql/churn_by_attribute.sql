-- Churn per value of each snapshot attribute.
WITH paying AS (
    SELECT monthly_charges, coalesce(lower(trim(churn, ' ')) = 'yes', false) AS has_left,
        lower(trim(COLUMNS(* EXCLUDE (customer_id, tenure, monthly_charges, total_charges, churn))
            ::TEXT, ' '))
    FROM customer_snapshot
    WHERE monthly_charges > 0
)
SELECT attribute_name, attribute_value, count(*) AS customers,
    count(*) FILTER (has_left) AS churned,
    sum(if(has_left, monthly_charges, 0))::DECIMAL(18, 2) AS churned_mrr,
    (10000 * churned // nullif(customers, 0) * 0.01)::DECIMAL(18, 1) AS churn_rate_pct,
    (1000 * churned * (SELECT count(*) FROM paying)
        // nullif(customers * (SELECT count(*) FROM paying WHERE has_left), 0)
        * 0.001)::DECIMAL(18, 2) AS lift
FROM paying UNPIVOT INCLUDE NULLS (
    attribute_value FOR attribute_name IN (COLUMNS(* EXCLUDE (monthly_charges, has_left))))
GROUP BY attribute_name, attribute_value
