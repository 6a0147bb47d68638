-- Upgrades that don't raise MRR.
-- uses: tested_ledger
FROM tested_ledger WHERE lower(mrr_type) = 'expansion' AND NOT mrr_delta > 0
