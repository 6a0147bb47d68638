-- Customers with several signups.
-- uses: tested_ledger
SELECT customer_id, count(customer_id) FILTER (lower(mrr_type) = 'new') AS new_count
FROM tested_ledger
GROUP BY ALL
HAVING new_count > 1
