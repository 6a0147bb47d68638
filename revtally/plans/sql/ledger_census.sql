-- Nine counts of ledger rows.
-- uses: unified_ledger
UNPIVOT (
    SELECT count(*) AS total_events,
        count(*) FILTER (data_source = 'telco') AS telco_events,
        count(*) FILTER (data_source = 'stripe') AS stripe_events,
        count(*) FILTER (mrr_type = 'new') AS new_subs,
        count(*) FILTER (mrr_type = 'expansion') AS expansions,
        count(*) FILTER (mrr_type = 'contraction') AS contractions,
        count(*) FILTER (mrr_type = 'churn') AS churns,
        count(*) FILTER (mrr_type = 'reactivation') AS reactivations,
        count(*) - count(mrr_delta) AS null_mrr_deltas
    FROM unified_ledger
) ON COLUMNS(*) INTO NAME metric VALUE value
