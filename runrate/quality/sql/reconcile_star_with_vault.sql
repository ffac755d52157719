-- The subscriptions and ARR behind the marts of the star and of the vault, by year and plan.
WITH star AS (
    SELECT year_key::INTEGER AS year_key, plan_id, count(DISTINCT subscription_id) AS n, sum(arr_amount) AS arr
    FROM ${start_events}
    WHERE arr_amount IS NOT NULL
    GROUP BY ALL
),
vault AS (
    SELECT year(event_date)::INTEGER AS year_key, plan_code AS plan_id,
           count(DISTINCT subscription_id) AS n, sum(arr_amount) AS arr
    FROM ${first_vault_fact}
    WHERE arr_amount IS NOT NULL AND NOT is_churn
    GROUP BY ALL
)
SELECT coalesce(star.year_key, vault.year_key) AS year_key, coalesce(star.plan_id, vault.plan_id) AS plan_id,
       coalesce(star.n, 0)::BIGINT AS star_subscriptions, coalesce(vault.n, 0)::BIGINT AS vault_subscriptions,
       coalesce(star.arr, 0)::DECIMAL(28, 2) AS star_arr_usd, coalesce(vault.arr, 0)::DECIMAL(28, 2) AS vault_arr_usd,
       (vault_arr_usd - star_arr_usd)::DECIMAL(28, 2) AS difference_usd
FROM star
FULL JOIN vault ON star.year_key IS NOT DISTINCT FROM vault.year_key AND star.plan_id IS NOT DISTINCT FROM vault.plan_id
