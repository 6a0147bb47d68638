-- All sizeable attribute combinations with at least 1.5 times the overall churn.
WITH paying AS (
    SELECT customer_id, coalesce(lower(trim(churn, ' ')) = 'yes', false) AS has_left,
        contract, dependents, internet_service, online_security, paperless_billing,
        partner, payment_method, senior_citizen::TEXT AS senior_citizen, tech_support
    FROM customer_snapshot
    WHERE monthly_charges > 0
),
met AS (
    SELECT has_left, list(name || '=' || lower(trim(content, ' ')) ORDER BY name) AS conditions
    FROM paying UNPIVOT (content FOR name IN (COLUMNS(* EXCLUDE (customer_id, has_left))))
    WHERE trim(content, ' ') <> ''
    GROUP BY customer_id, has_left
),
subsets AS (
    SELECT has_left, list_filter(conditions, lambda c, i: chosen & (1 << (i - 1)) > 0) AS picked
    FROM (SELECT *, unnest(range(1, 1 << len(conditions))) AS chosen FROM met)
)
SELECT array_to_string(picked, ';') AS segment, len(picked)::INT AS conditions,
    count(*) AS customers, count(*) FILTER (has_left) AS churned,
    (10000 * churned // nullif(customers, 0) * 0.01)::DECIMAL(18, 1) AS churn_rate_pct
FROM subsets
GROUP BY picked
HAVING churned > 0 AND 100 * customers >= (SELECT count(*) FROM paying)
    AND 2 * churned * (SELECT count(*) FROM paying)
        >= 3 * customers * (SELECT count(*) FROM paying WHERE has_left)
