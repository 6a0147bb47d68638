-- The first snapshot and all valid updates of it.
FROM snapshot_updates
WHERE length(customer_id) <= 50
    AND coalesce(length(gender), 0) <= 10
    AND coalesce(length(payment_method), 0) <= 40
    AND [x FOR x IN [partner, dependents, phone_service, paperless_billing, churn]
        IF length(x) > 5] = []
    AND [x FOR x IN [multiple_lines, internet_service, online_security, online_backup,
        device_protection, tech_support, streaming_tv, streaming_movies, contract, total_charges]
        IF length(x) > 20] = []
UNION ALL BY NAME
FROM customer_snapshot
