-- The sixteen checks with their numbers of offenders.
WITH billing AS MATERIALIZED ${stg_billing_subscriptions},
customers AS MATERIALIZED ${dim_customers},
plans AS MATERIALIZED ${dim_plans},
fact AS MATERIALIZED ${fct_subscription_events},
checks(check_no, table_name, check_name) AS (VALUES
    (1, 'stg_billing_subscriptions', 'subscription_id is unique'),
    (2, 'stg_billing_subscriptions', 'subscription_id is not null'),
    (3, 'stg_billing_subscriptions', 'billing_cycle is one of ''monthly'', ''annual'''),
    (4, 'stg_billing_subscriptions', 'annual_price_usd is not null when billing_cycle = ''annual'''),
    (5, 'dim_subscriptions', 'subscription_id is unique'),
    (6, 'dim_subscriptions', 'subscription_id is not null'),
    (7, 'fct_subscription_events', 'arr_amount is null when billing_cycle = ''monthly'''),
    (8, 'dim_customers', 'customer_id is unique'),
    (9, 'dim_customers', 'customer_id is not null'),
    (10, 'dim_customers', 'country_code is not null'),
    (11, 'dim_plans', 'plan_id is unique'),
    (12, 'dim_plans', 'plan_tier is not null'),
    (13, 'fct_subscription_events', 'customer_id is in dim_customers'),
    (14, 'fct_subscription_events', 'plan_id is in dim_plans'),
    (15, 'fct_subscription_events', 'country_code is not null'),
    (16, 'mart_revenue_summary', 'year_key, month_key, plan_tier, country_code, customer_segment is unique')
),
offenders(check_no, n) AS (
    SELECT check_no, failed_rows FROM ${check_required_values}
    UNION ALL SELECT unnest([1, 5]), 1 FROM billing GROUP BY subscription_id HAVING count(*) > 1
    UNION ALL SELECT 3, 1 FROM billing WHERE billing_cycle <> 'monthly' AND billing_cycle <> 'annual'
    UNION ALL SELECT 8, 1 FROM customers GROUP BY customer_id HAVING count(*) > 1
    UNION ALL SELECT 11, 1 FROM plans GROUP BY plan_id HAVING count(*) > 1
    UNION ALL SELECT 13, 1 FROM fact ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 14, 1 FROM fact ANTI JOIN plans USING (plan_id)
    UNION ALL SELECT 16, 1 FROM ${check_mart_grain}
)
SELECT checks.*, coalesce(sum(n), 0)::BIGINT AS failed_rows, sum(n) IS NULL AS passed
FROM checks
LEFT JOIN offenders USING (check_no)
GROUP BY ALL
