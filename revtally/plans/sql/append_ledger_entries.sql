-- The sound hand-typed entries whose ids the ledger lacks.
-- uses: unified_ledger, sound_entries
FROM sound_entries ANTI JOIN unified_ledger USING (subscription_id)
