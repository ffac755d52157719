-- What the nine exports hold after a run on the first billing extract, and after one on the second alone.
WITH runs AS (
    SELECT 1 AS run_no, * FROM ${star_full_refresh}
    UNION ALL
    SELECT 2, * FROM (WITH raw_billing_subscriptions AS (FROM raw_billing_updates) FROM ${star_full_refresh})
),
headers(table_name, header) AS (VALUES
    ('stg_billing_subscriptions', 'subscription_id,customer_id,plan_id,status,billing_cycle,monthly_price_usd,'
        || 'annual_price_usd,start_date,cancelled_date,trial_start_date,trial_end_date,loaded_at'),
    ('stg_customers', 'customer_id,customer_name,country_code,customer_segment,industry,created_at,loaded_at'),
    ('stg_plans', 'plan_id,plan_name,plan_tier,plan_category,base_monthly_price_usd,base_annual_price_usd,'
        || 'max_seats,created_at,loaded_at'),
    ('dim_subscriptions', 'subscription_id,customer_id,plan_id,status,billing_cycle,annual_price_usd,mrr_amount,'
        || 'start_date,cancelled_date,country_code'),
    ('dim_customers', 'customer_id,customer_name,country_code,customer_segment,industry,created_at'),
    ('dim_plans', 'plan_id,plan_name,plan_tier,plan_category,base_monthly_price_usd,base_annual_price_usd'),
    ('fct_subscription_events', 'event_id,subscription_id,customer_id,plan_id,event_date,event_type,billing_cycle,'
        || 'mrr_amount,arr_amount,mrr_delta,country_code,customer_segment,plan_tier,plan_category'),
    ('mart_arr', 'year_key,plan_id,country_code,active_subscription_count,total_arr_usd,'
        || 'avg_arr_per_subscription_usd,snapshot_date'),
    ('mart_revenue_summary', 'year_key,month_key,plan_tier,plan_category,country_code,customer_segment,'
        || 'active_subscriptions,total_mrr_usd,total_arr_usd')
)
SELECT run_no, table_name, header, row_count, control_total FROM runs JOIN headers USING (table_name)
