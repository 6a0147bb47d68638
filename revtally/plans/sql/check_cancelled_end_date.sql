-- Cancellations without an end date.
-- uses: tested_ledger
FROM tested_ledger WHERE lower(status) = 'cancelled' AND end_date IS NULL
