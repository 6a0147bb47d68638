-- Cancellations that don't lower MRR.
-- uses: tested_ledger
FROM tested_ledger WHERE lower(mrr_type) = 'churn' AND NOT mrr_delta < 0
