-- Violations of the declared rules in the unvalidated inputs.
WITH declared (table_name, key_name, required, lengths) AS (
    VALUES
        ('billing_feed', 'subscription_id',
            ['subscription_id', 'customer_id', 'mrr_amount', 'status', 'start_date'],
            MAP {'subscription_id': 50, 'customer_id': 50, 'customer_name': 100, 'plan_name': 50,
                'status': 20}),
        ('snapshot_updates', 'customer_id', ['customer_id'],
            MAP {'customer_id': 50, 'gender': 10, 'partner': 5, 'dependents': 5,
                'phone_service': 5, 'multiple_lines': 20, 'internet_service': 20,
                'online_security': 20, 'online_backup': 20, 'device_protection': 20,
                'tech_support': 20, 'streaming_tv': 20, 'streaming_movies': 20, 'contract': 20,
                'paperless_billing': 5, 'payment_method': 40, 'total_charges': 20, 'churn': 5}),
        ('manual_ledger', 'subscription_id',
            ['subscription_id', 'customer_id', 'mrr_amount', 'status', 'start_date',
                'event_month', 'mrr_type', 'mrr_delta', 'data_source'],
            MAP {'subscription_id': 80, 'customer_id': 60, 'customer_name': 110, 'plan_name': 50,
                'status': 20, 'mrr_type': 20, 'data_source': 20})
),
cells (table_name, column_name, content) AS (
    SELECT 'billing_feed', * FROM (SELECT COLUMNS(*)::TEXT FROM billing_feed WHERE NOT is_delete)
        UNPIVOT INCLUDE NULLS (content FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'snapshot_updates', * FROM (SELECT COLUMNS(*)::TEXT FROM snapshot_updates)
        UNPIVOT INCLUDE NULLS (content FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'manual_ledger', * FROM (SELECT COLUMNS(*)::TEXT FROM manual_ledger)
        UNPIVOT INCLUDE NULLS (content FOR name IN (COLUMNS(*)))
),
counted AS (
    SELECT table_name, column_name,
        count(*) FILTER (content IS NULL AND column_name IN required) AS not_null,
        count(*) FILTER (length(content) > lengths[column_name]) AS max_length,
        count(content) FILTER (column_name = key_name)
            - count(DISTINCT content) FILTER (column_name = key_name) AS primary_key
    FROM cells JOIN declared USING (table_name)
    GROUP BY ALL
)
FROM counted UNPIVOT (violations FOR rule IN (not_null, max_length, primary_key))
WHERE violations > 0
