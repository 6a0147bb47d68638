-- The executive summary of the accepted CSV records.
-- uses: load_billing_csv as billing_events, load_snapshot_csv as customer_snapshot
-- uses: executive_summary
FROM executive_summary
