-- The rows behind the checks that a value is present or absent.
WITH billing AS ${stg_billing_subscriptions},
customers AS ${dim_customers},
fact AS ${fct_subscription_events},
offenders(check_no, row_key) AS (
    SELECT unnest([2, 6]), customer_id FROM billing WHERE subscription_id IS NULL
    UNION ALL SELECT 4, subscription_id FROM billing WHERE annual_price_usd IS NULL AND billing_cycle = 'annual'
    UNION ALL SELECT 7, event_id FROM fact WHERE arr_amount IS NOT NULL AND billing_cycle = 'monthly'
    UNION ALL SELECT 9, customer_name FROM customers WHERE customer_id IS NULL
    UNION ALL SELECT 10, customer_id FROM customers WHERE country_code IS NULL
    UNION ALL SELECT 12, plan_id FROM ${dim_plans} WHERE plan_tier IS NULL
    UNION ALL SELECT 15, event_id FROM fact WHERE country_code IS NULL
)
SELECT check_no, row_key, count(*) AS failed_rows FROM offenders GROUP BY ALL
