-- Expected customers per state for 24 months.
-- uses: plan_chain_states, plan_chain_moves
WITH RECURSIVE ahead (months_ahead, plan_state, expected_customers) AS (
    SELECT 0, plan_state, customers::DOUBLE FROM plan_chain_states
    UNION ALL
    SELECT months_ahead + 1, to_state, sum(expected_customers * probability)
    FROM ahead JOIN plan_chain_moves ON from_state = plan_state
    WHERE months_ahead < 24
    GROUP BY months_ahead, to_state
)
SELECT ahead.*, expected_customers * price AS expected_mrr
FROM ahead JOIN plan_chain_states USING (plan_state)
