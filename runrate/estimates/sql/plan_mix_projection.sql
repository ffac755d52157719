-- The observed monthly moves between plans, applied 24 times to the subscriptions of December 2024.
WITH RECURSIVE states AS (
    SELECT subscription_id, month, if(status = 'cancelled', 'cancelled', coalesce(plan_code, 'unknown')) AS state
    FROM ${month_end_states}
),
moves AS (
    SELECT state, lead(state) OVER (PARTITION BY subscription_id ORDER BY month) AS next_state
    FROM states
    QUALIFY next_state IS NOT NULL
),
today AS (SELECT state, (count(*) FILTER (month = TIMESTAMP '2024-12-01'))::DOUBLE AS n FROM states GROUP BY ALL),
chain AS MATERIALIZED (
    SELECT state, next_state, count(*) / sum(count(*)) OVER (PARTITION BY state) AS probability
    FROM moves
    GROUP BY state, next_state
    UNION ALL
    SELECT state, state, if(state IN (SELECT state FROM moves), 0, 1) FROM today
),
projection(months_ahead, state, expected_subscriptions) AS (
    SELECT 0, state, n FROM today
    UNION ALL
    SELECT months_ahead + 1, next_state, sum(expected_subscriptions * probability)
    FROM projection
    JOIN chain USING (state)
    WHERE months_ahead < 24
    GROUP BY ALL
)
SELECT * FROM projection
