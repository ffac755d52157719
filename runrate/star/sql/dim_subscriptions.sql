-- The subscription dimension.
SELECT subscription_id, customer_id, plan_id, status, billing_cycle, arr_amount AS annual_price_usd, mrr_amount,
       start_date, cancelled_date, NULL::VARCHAR AS country_code
FROM ${typed_billing(raw_billing_subscriptions)}
