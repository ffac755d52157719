-- The fact's keys that their dimensions lack.
WITH fact AS ${fct_subscription_events},
orphans AS (
    SELECT 'dim_customers' AS parent_table, customer_id AS missing_key, *
    FROM fact ANTI JOIN ${dim_customers} USING (customer_id)
    UNION ALL SELECT 'dim_plans', plan_id, * FROM fact ANTI JOIN ${dim_plans} USING (plan_id)
    UNION ALL SELECT 'dim_subscriptions', subscription_id, * FROM fact ANTI JOIN ${dim_subscriptions} USING (subscription_id)
)
SELECT parent_table, missing_key, count(*) AS events, coalesce(sum(mrr_delta), 0)::DECIMAL(28, 2) AS mrr_delta_usd,
       min(event_date) AS first_event_date, max(event_date) AS last_event_date
FROM orphans
GROUP BY ALL
