-- The number of paying snapshot customers.
SELECT 'NEW rows' AS event_type, count(*) AS total FROM customer_snapshot WHERE monthly_charges > 0
