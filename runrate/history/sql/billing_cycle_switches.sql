-- Moves between monthly and annual billing per month.
WITH switches AS (
    SELECT *, lag(mrr_amount) OVER history AS old_mrr, lag(annual_price_usd) OVER history AS old_price
    FROM ${subscription_versions}
    WHERE status = 'active' AND billing_cycle IN ('monthly', 'annual')
    WINDOW history AS (PARTITION BY subscription_id ORDER BY valid_from)
    QUALIFY billing_cycle <> lag(billing_cycle) OVER history
)
SELECT strftime(valid_from, '%Y-%m') AS month_key, billing_cycle AS to_cycle, count(*) AS switches,
       count(DISTINCT subscription_id) AS subscriptions,
       (coalesce(sum(mrr_amount), 0) - coalesce(sum(old_mrr), 0))::DECIMAL(28, 2) AS mrr_change_usd,
       coalesce(sum(if(billing_cycle = 'annual', annual_price_usd, -old_price)), 0)::DECIMAL(28, 2) AS arr_change_usd
FROM switches
GROUP BY ALL
