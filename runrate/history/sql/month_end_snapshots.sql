-- Subscriptions, MRR and ARR at each month end, by status and billing cycle.
SELECT last_day(month) AS snapshot_date, status, billing_cycle, count(*) AS subscriptions,
       coalesce(sum(mrr_amount), 0)::DECIMAL(28, 2) AS mrr_usd,
       coalesce(sum(annual_price_usd) FILTER (billing_cycle = 'annual'), 0)::DECIMAL(28, 2) AS arr_usd
FROM ${month_end_states}
GROUP BY ALL
