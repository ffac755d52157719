-- The rows of one delivery that have a subscription id, with amounts in cents.
SELECT * REPLACE (
    if(abs(annual_price_usd) < 1e12, try_cast(annual_price_usd::VARCHAR AS DECIMAL(18, 2)), NULL) AS annual_price_usd,
    if(abs(mrr_amount) < 1e12, try_cast(mrr_amount::VARCHAR AS DECIMAL(18, 2)), NULL) AS mrr_amount)
FROM $source
WHERE subscription_id IS NOT NULL
