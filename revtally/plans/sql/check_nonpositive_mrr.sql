-- Rows without a positive amount.
-- uses: tested_ledger
FROM tested_ledger WHERE NOT mrr_amount > 0
