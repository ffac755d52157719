-- The rows and sums per year that the vault's six names show after each delivery.
WITH later_fact AS MATERIALIZED ${vault_fct_events},
first_stage AS MATERIALIZED ${staged_feed(billing_feed)},
shown(load_no, table_name, year_key, amount) AS (
    SELECT 1, 'raw.billing_subscriptions', year(load_dts), NULL FROM billing_feed
    UNION ALL SELECT 2, 'raw.billing_subscriptions', year(load_dts), NULL FROM billing_feed_delta
    UNION ALL SELECT 1, 'vault.stg_billing__subscriptions', year(load_dts), mrr_amount FROM first_stage
    UNION ALL SELECT 2, 'vault.stg_billing__subscriptions', year(load_dts), mrr_amount
        FROM ${staged_feed(billing_feed_delta)}
    UNION ALL SELECT 1, 'vault.hub_subscription', year(min(load_dts)), NULL FROM first_stage GROUP BY subscription_id
    UNION ALL SELECT 2, 'vault.hub_subscription', year(load_dts), NULL FROM ${hub_subscription}
    UNION ALL SELECT 1, 'vault.sat_subscription_status', year(load_dts), mrr_amount FROM first_stage
    UNION ALL SELECT 2, 'vault.sat_subscription_status', year(load_dts), mrr_amount FROM ${sat_subscription_status}
    UNION ALL SELECT 1, 'vault.fct_subscription_events', year(event_date), mrr_amount FROM ${first_vault_fact}
    UNION ALL SELECT 2, 'vault.fct_subscription_events', year(event_date), mrr_amount FROM later_fact
    UNION ALL SELECT 1, 'mart.mart_arr', year_key, arr FROM ${vault_full_load}
    UNION ALL SELECT 2, 'mart.mart_arr', year_key, arr FROM ${annual_revenue(later_fact)}
),
names(table_name, column_names) AS (
    SELECT unnest(['raw.billing_subscriptions', 'vault.stg_billing__subscriptions']),
           'subscription_id,user_id,plan_code,status,billing_cycle,annual_price_usd,mrr_amount,start_date,'
           || 'cancelled_date,country_code,record_source,load_dts'
    UNION ALL SELECT 'vault.hub_subscription', 'subscription_hk,subscription_bk,load_dts,record_source'
    UNION ALL SELECT 'vault.sat_subscription_status', 'subscription_hk,load_dts,hash_diff,status,start_date,'
        || 'cancelled_date,mrr_amount,billing_cycle,annual_price_usd'
    UNION ALL SELECT 'vault.fct_subscription_events', 'subscription_id,plan_code,country_code,event_date,event_type,'
        || 'mrr_amount,mrr_delta,arr_amount,is_churn,is_new_business'
    UNION ALL SELECT 'mart.mart_arr', 'year_key,plan_key,country_code,arr,active_annual_subscriptions'
)
SELECT load_no, table_name, year_key::INTEGER AS year_key, count(*) AS row_count,
       sum(amount)::DECIMAL(28, 2) AS control_total, column_names
FROM shown
JOIN names USING (table_name)
GROUP BY ALL
