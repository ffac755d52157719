-- Moves between statuses and the days spent before them.
WITH stays AS (
    SELECT subscription_id, status, valid_from
    FROM ${subscription_versions}
    WHERE status IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY subscription_id ORDER BY valid_from)
),
moves AS (
    SELECT subscription_id, status AS from_status, lead(status) OVER history AS to_status,
           (epoch_us(lead(valid_from) OVER history) - epoch_us(valid_from)) / 86400e6 AS days
    FROM stays
    WINDOW history AS (PARTITION BY subscription_id ORDER BY valid_from)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT subscription_id) AS subscriptions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS exit_share, avg(days) AS avg_days, max(days) AS max_days
FROM moves
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
