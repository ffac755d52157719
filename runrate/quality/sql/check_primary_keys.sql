-- Null and repeated primary keys of the nine tables.
WITH tables(table_name, keys_from) AS (VALUES
    ('stg_billing_subscriptions', 'billing'), ('dim_subscriptions', 'billing'),
    ('stg_customers', 'customers'), ('dim_customers', 'customers'),
    ('stg_plans', 'plans'), ('dim_plans', 'plans'),
    ('fct_subscription_events', 'fact'), ('mart_arr', 'arr'), ('mart_revenue_summary', 'summary')
),
keys(keys_from, parts) AS (
    SELECT 'billing', [subscription_id] FROM ${dim_subscriptions}
    UNION ALL SELECT 'customers', [customer_id] FROM ${dim_customers}
    UNION ALL SELECT 'plans', [plan_id] FROM ${dim_plans}
    UNION ALL SELECT 'fact', [event_id] FROM ${fct_subscription_events}
    UNION ALL SELECT 'arr', [year_key, plan_id, country_code] FROM ${mart_arr}
    UNION ALL SELECT 'summary', [year_key, month_key, plan_tier, country_code, customer_segment]
              FROM ${mart_revenue_summary}
),
numbered AS (
    SELECT *, list_count(parts) = len(parts) AS complete, row_number() OVER (PARTITION BY keys_from, parts) AS nth
    FROM keys
)
SELECT table_name, count(parts) AS row_count,
       count(*) FILTER (NOT complete) AS null_key_rows,
       count(*) FILTER (complete AND nth = 2) AS repeated_keys,
       count(*) FILTER (complete AND nth > 1) AS surplus_rows,
       null_key_rows + repeated_keys = 0 AS passed
FROM tables
LEFT JOIN numbered USING (keys_from)
GROUP BY table_name
