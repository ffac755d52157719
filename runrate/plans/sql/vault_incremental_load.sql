-- The vault's mart before and after the second delivery.
WITH later_fact AS ${vault_fct_events},
states AS (
    SELECT *, false AS later FROM ${vault_full_load}
    UNION ALL
    SELECT *, true FROM ${annual_revenue(later_fact)}
)
SELECT year_key, plan_key, country_code,
       sum(if(later, 0, arr))::DECIMAL(28, 2) AS arr_before,
       sum(if(later, arr, 0))::DECIMAL(28, 2) AS arr_after,
       sum(if(later, arr, -arr))::DECIMAL(28, 2) AS arr_change,
       sum(if(later, 0, active_annual_subscriptions))::BIGINT AS subscriptions_before,
       sum(if(later, active_annual_subscriptions, 0))::BIGINT AS subscriptions_after
FROM states
GROUP BY ALL
