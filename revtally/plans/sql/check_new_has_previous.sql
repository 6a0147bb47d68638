-- Signups with an earlier amount.
-- uses: tested_ledger
FROM tested_ledger WHERE lower(mrr_type) = 'new' AND previous_mrr IS NOT NULL
