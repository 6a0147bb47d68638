-- The ledger together with the hand-typed entries.
-- uses: unified_ledger
FROM unified_ledger UNION ALL FROM manual_ledger
