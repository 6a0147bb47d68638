-- The accepted billing records.
-- uses: judged_billing_lines
SELECT DISTINCT record.* FROM judged_billing_lines WHERE outcome = 'accepted'
