-- The billing log as it is.
SELECT * FROM billing_events
