-- What is live on every day.
WITH book AS ${subscription_book},
days AS (SELECT unnest(generate_series(min(start_date), DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS balance_date FROM book)
SELECT balance_date, count(subscription_id) AS live_subscriptions, count(DISTINCT customer_id) AS live_customers,
       coalesce(sum(mrr_amount), 0)::DECIMAL(28, 2) AS mrr_usd,
       coalesce(sum(annual_price_usd), 0)::DECIMAL(28, 2) AS arr_usd
FROM days
LEFT JOIN book ON start_date <= balance_date AND coalesce(cancelled_date, DATE '9999-12-31') > balance_date
GROUP BY ALL
