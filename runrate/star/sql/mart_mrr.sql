-- MRR started, cancelled and standing by month, plan and country.
WITH months AS (
    SELECT left(event_date::VARCHAR, 7) AS month_key, plan_id, country_code,
           coalesce(sum(mrr_amount) FILTER (event_type <> 'cancellation'), 0)::DECIMAL(28, 2) AS started_mrr_usd,
           coalesce(sum(mrr_amount) FILTER (event_type = 'cancellation'), 0)::DECIMAL(28, 2) AS cancelled_mrr_usd,
           coalesce(sum(mrr_delta), 0)::DECIMAL(28, 2) AS net_mrr_usd,
           coalesce(sum(if(event_type = 'cancellation', -arr_amount, arr_amount)), 0)::DECIMAL(28, 2) AS net_arr_usd
    FROM ${fct_subscription_events}
    GROUP BY ALL
)
SELECT *,
       (SELECT sum(earlier.net_mrr_usd)
        FROM months AS earlier
        WHERE earlier.month_key <= months.month_key
          AND earlier.plan_id IS NOT DISTINCT FROM months.plan_id
          AND earlier.country_code IS NOT DISTINCT FROM months.country_code)::DECIMAL(28, 2) AS closing_mrr_usd
FROM months
