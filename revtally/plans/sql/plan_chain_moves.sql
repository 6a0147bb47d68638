-- Transition chances, with a loop on every state; a state never left keeps everyone.
-- uses: plan_chain_states, plan_transition_matrix
SELECT from_state, to_state, probability FROM plan_transition_matrix
UNION ALL
SELECT plan_state, plan_state,
    (plan_state NOT IN (SELECT from_state FROM plan_transition_matrix))::DOUBLE
FROM plan_chain_states
