-- The run log of a full refresh.
WITH sizes(table_name, row_count, control_total) AS (
    SELECT 'stg_billing_subscriptions', count(*), sum(annual_price_usd) FROM ${stg_billing_subscriptions}
    UNION ALL SELECT 'stg_customers', count(*), NULL FROM raw_customers
    UNION ALL SELECT 'stg_plans', count(*), NULL FROM raw_plans
    UNION ALL SELECT 'dim_subscriptions', count(*), sum(mrr_amount) FROM ${dim_subscriptions}
    UNION ALL SELECT 'dim_customers', count(*), NULL FROM raw_customers
    UNION ALL SELECT 'dim_plans', count(*), NULL FROM raw_plans
    UNION ALL SELECT 'fct_subscription_events', count(*), sum(mrr_delta) FROM ${fct_subscription_events}
    UNION ALL SELECT 'mart_arr', count(*), sum(total_arr_usd) FROM ${mart_arr}
    UNION ALL SELECT 'mart_revenue_summary', count(*), sum(total_arr_usd) FROM ${mart_revenue_summary}
),
failures AS (SELECT table_name, count(*) AS n FROM ${quality_report} WHERE NOT passed GROUP BY ALL)
SELECT table_name, row_count, control_total::DECIMAL(28, 2) AS control_total, coalesce(n, 0) AS failed_checks
FROM sizes
LEFT JOIN failures USING (table_name)
