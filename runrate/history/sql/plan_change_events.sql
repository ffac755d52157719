-- Each change of plan as an upgrade, a downgrade or a switch.
WITH levels AS (
    SELECT plan_id, max(MAP {'Starter': 1, 'Pro': 2, 'Enterprise': 3}[plan_tier]) AS level FROM raw_plans GROUP BY ALL
),
steps AS (
    SELECT subscription_id, valid_from AS changed_at, lag(plan_code) OVER history AS from_plan, plan_code AS to_plan,
           (mrr_amount - lag(mrr_amount) OVER history)::DECIMAL(18, 2) AS mrr_delta
    FROM ${subscription_versions}
    WHERE plan_code IS NOT NULL
    WINDOW history AS (PARTITION BY subscription_id ORDER BY valid_from)
)
SELECT subscription_id, changed_at,
       CASE sign(entered.level - exited.level) WHEN 1 THEN 'plan_upgrade' WHEN -1 THEN 'plan_downgrade'
            ELSE 'plan_switch' END AS event_type,
       from_plan, to_plan, mrr_delta
FROM steps
LEFT JOIN levels AS exited ON exited.plan_id = from_plan
LEFT JOIN levels AS entered ON entered.plan_id = to_plan
WHERE from_plan <> to_plan
