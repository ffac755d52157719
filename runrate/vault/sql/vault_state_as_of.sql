-- Each subscription's last satellite row of 2024 or earlier.
SELECT hub.subscription_bk AS subscription_id, satellite.* EXCLUDE (subscription_hk, hash_diff)
FROM ${sat_subscription_status} AS satellite
JOIN ${hub_subscription} AS hub USING (subscription_hk)
WHERE satellite.load_dts < TIMESTAMP '2025-01-01'
QUALIFY row_number() OVER (
    PARTITION BY subscription_hk
    ORDER BY satellite.load_dts DESC, hash_diff DESC, start_date DESC, cancelled_date DESC, status DESC,
             mrr_amount DESC, billing_cycle DESC) = 1
