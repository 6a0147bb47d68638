-- Monthly transitions between states.
-- uses: monthly_plan_states
SELECT from_state, to_state, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS probability
FROM monthly_plan_states
WHERE to_state IS NOT NULL
GROUP BY from_state, to_state
