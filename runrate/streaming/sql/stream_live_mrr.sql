-- The MRR and ARR of the subscriptions whose current version is active.
SELECT plan_code, country_code, count(*) AS active_subscriptions,
       coalesce(sum(mrr_amount), 0)::DECIMAL(28, 2) AS mrr_usd,
       coalesce(sum(annual_price_usd) FILTER (billing_cycle = 'annual'), 0)::DECIMAL(28, 2) AS arr_usd
FROM ${subscription_versions}
WHERE is_current AND status = 'active'
GROUP BY ALL
