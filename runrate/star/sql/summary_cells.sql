-- The revenue summary of any set of events.
SELECT left(event_date::VARCHAR, 4) AS year_key, left(event_date::VARCHAR, 7) AS month_key,
       plan_tier, plan_category, country_code, customer_segment,
       count(DISTINCT subscription_id) AS active_subscriptions,
       sum(mrr_amount)::DECIMAL(28, 2) AS total_mrr_usd,
       coalesce(sum(arr_amount), 0)::DECIMAL(28, 2) AS total_arr_usd
FROM $source
WHERE event_type <> 'cancellation'
GROUP BY ALL
