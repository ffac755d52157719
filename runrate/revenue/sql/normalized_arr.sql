-- Run-rate ARR beside contracted ARR for each plan.
SELECT plan_id, count(*) AS subscriptions, count(*) FILTER (billing_cycle = 'annual') AS annual_subscriptions,
       (12 * sum(mrr_amount))::DECIMAL(28, 2) AS normalized_arr_usd,
       coalesce(sum(annual_price_usd), 0)::DECIMAL(28, 2) AS contracted_arr_usd,
       coalesce(sum(12 * mrr_amount - annual_price_usd), 0)::DECIMAL(28, 2) AS rounding_gap_usd
FROM ${live_at_report_date}
WHERE mrr_amount IS NOT NULL
GROUP BY ALL
