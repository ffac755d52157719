-- Each account with the smallest account it can reach through shared subscriptions.
WITH RECURSIVE owners AS (
    SELECT DISTINCT subscription_id, user_id FROM billing_feed WHERE subscription_id <> '' AND user_id <> ''
),
neighbours AS (
    SELECT DISTINCT one.user_id, other.user_id AS neighbour FROM owners AS one JOIN owners AS other USING (subscription_id)
),
reached(user_id, origin) AS (
    SELECT user_id, user_id FROM owners
    UNION
    SELECT neighbour, origin FROM reached JOIN neighbours USING (user_id) WHERE origin < neighbour
),
members AS (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY ALL),
sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS group_accounts, count(DISTINCT subscription_id) AS group_subscriptions
    FROM members
    JOIN owners USING (user_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (group_id)
