-- The annual events whose ARR is not their subscription's current annual price.
SELECT DISTINCT event_id, subscription_id, arr_amount, latest.billing_cycle AS current_cycle,
       annual_price_usd AS current_annual_price_usd,
       (coalesce(annual_price_usd, 0) - coalesce(arr_amount, 0))::DECIMAL(18, 2) AS difference
FROM ${fct_subscription_events} AS event
JOIN ${dim_subscriptions_upsert} AS latest USING (subscription_id)
WHERE event.billing_cycle = 'annual' AND arr_amount IS DISTINCT FROM annual_price_usd
