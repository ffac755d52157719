-- Starts, cancellations and net revenue per month, every billing row counting once.
WITH flagged AS (
    SELECT *, false AS had_trial, cancelled_date IS NOT NULL AS was_cancelled
    FROM ${typed_billing(raw_billing_subscriptions)}
)
SELECT left(event_date::VARCHAR, 7) AS month_key, plan_tier, country_code, customer_segment,
       count(*) FILTER (event_type <> 'cancellation') AS starts,
       count(*) FILTER (event_type = 'cancellation') AS cancellations,
       coalesce(sum(mrr_delta), 0)::DECIMAL(28, 2) AS net_mrr_usd,
       coalesce(sum(if(event_type = 'cancellation', -arr_amount, arr_amount)), 0)::DECIMAL(28, 2) AS net_arr_usd
FROM ${plain_events(flagged)}
LEFT JOIN ${customer_master} USING (customer_id)
LEFT JOIN ${plan_master} USING (plan_id)
GROUP BY ALL
