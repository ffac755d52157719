-- The typed billing extract.
SELECT subscription_id, customer_id, plan_id, status, billing_cycle, monthly_price_usd, annual_price_usd,
       COLUMNS('.*_date$')
FROM ${typed_billing(raw_billing_subscriptions)}
