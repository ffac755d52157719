-- The share of each month's opening subscriptions and MRR that was cancelled in it.
WITH opening AS (
    SELECT *, strftime(month_end + 1, '%Y-%m') AS month_key, cancelled_date <= last_day(month_end + 1) AS churns
    FROM ${live_at_month_ends}
    WHERE month_end < DATE '2024-12-31'
)
SELECT month_key, plan_tier, billing_cycle,
       count(*) AS opening_subscriptions, count(*) FILTER (churns) AS churned_subscriptions,
       coalesce(sum(mrr_amount), 0)::DECIMAL(28, 2) AS opening_mrr_usd,
       coalesce(sum(mrr_amount) FILTER (churns), 0)::DECIMAL(28, 2) AS churned_mrr_usd,
       churned_subscriptions / opening_subscriptions AS churn_rate,
       churned_mrr_usd::DOUBLE / nullif(opening_mrr_usd, 0)::DOUBLE AS mrr_churn_rate
FROM opening
GROUP BY month_key, plan_tier, billing_cycle
