-- Each subscription's first trial, its activation within 45 days, and the outcome.
WITH used AS (SELECT * FROM billing_feed WHERE subscription_id IS NOT NULL AND load_dts IS NOT NULL),
trials AS (SELECT subscription_id, min(load_dts) AS trial_at FROM used WHERE status = 'trialing' GROUP BY ALL),
matched AS (
    SELECT *,
           (SELECT min(load_dts)
            FROM used
            WHERE used.subscription_id = trials.subscription_id AND status = 'active'
              AND load_dts > trial_at AND load_dts <= trial_at + INTERVAL 45 DAY) AS activated_at
    FROM trials
)
SELECT *,
       CASE WHEN activated_at IS NOT NULL THEN 'converted'
            WHEN (SELECT max(load_dts) FROM used) > trial_at + INTERVAL 45 DAY THEN 'expired'
            ELSE 'pending' END AS outcome
FROM matched
