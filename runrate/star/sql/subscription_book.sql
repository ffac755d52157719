-- One row per subscription with its customer's and plan's attributes.
SELECT subscription_id, customer_id, plan_id, status, billing_cycle, arr_amount AS annual_price_usd, mrr_amount,
       start_date, cancelled_date, trial_end_date IS NOT NULL AS had_trial,
       country_code, customer_segment, plan_tier, plan_category
FROM ${latest_billing(raw_billing_subscriptions)}
LEFT JOIN ${customer_master} USING (customer_id)
LEFT JOIN ${plan_master} USING (plan_id)
