-- Event ids on several rows.
-- uses: tested_ledger
SELECT subscription_id, count(subscription_id) AS cnt FROM tested_ledger GROUP BY ALL HAVING cnt > 1
