-- The values of coded columns that lie outside their domains.
WITH billing AS ${stg_billing_subscriptions},
plans AS ${dim_plans},
cells(table_name, column_name, bad_value, accepted) AS (
    SELECT 'stg_billing_subscriptions', 'status', status, ['active', 'cancelled'] FROM billing
    UNION ALL SELECT 'stg_billing_subscriptions', 'billing_cycle', billing_cycle, ['monthly', 'annual'] FROM billing
    UNION ALL SELECT 'dim_customers', 'customer_segment', customer_segment, ['SMB', 'Mid-Market', 'Enterprise']
              FROM ${dim_customers}
    UNION ALL SELECT 'dim_plans', 'plan_tier', plan_tier, ['Starter', 'Pro', 'Enterprise'] FROM plans
    UNION ALL SELECT 'dim_plans', 'plan_category', plan_category, ['Self-Service', 'Sales-Assisted'] FROM plans
    UNION ALL SELECT 'fct_subscription_events', 'event_type', event_type,
                     ['new_subscription', 'cancellation', 'trial_conversion', 'plan_upgrade']
              FROM ${fct_subscription_events}
)
SELECT table_name, column_name, bad_value, count(*) AS row_count
FROM cells
WHERE NOT list_contains(accepted, bad_value)
GROUP BY ALL
