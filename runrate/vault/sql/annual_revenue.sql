-- The vault's mart over a state of its fact.
SELECT year(event_date)::INTEGER AS year_key, plan_code AS plan_key, country_code,
       sum(arr_amount)::DECIMAL(28, 2) AS arr, count(DISTINCT subscription_id) AS active_annual_subscriptions
FROM $source
WHERE is_churn = false AND arr_amount IS NOT NULL
GROUP BY ALL
