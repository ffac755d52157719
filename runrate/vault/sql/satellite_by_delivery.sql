-- The rows of the status satellite, with the delivery that brought each.
SELECT sha256(subscription_id) AS subscription_hk, load_dts,
       sha256(concat_ws('|', status, mrr_amount::VARCHAR, billing_cycle, annual_price_usd::VARCHAR)) AS hash_diff,
       status, start_date, cancelled_date, mrr_amount, billing_cycle, annual_price_usd, delivery
FROM ${staged_deliveries}
QUALIFY load_dts IS NULL OR delivery = min(delivery) OVER (PARTITION BY subscription_id, load_dts)
