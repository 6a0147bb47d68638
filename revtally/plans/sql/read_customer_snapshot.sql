-- The customer snapshot as it is.
SELECT * FROM customer_snapshot
