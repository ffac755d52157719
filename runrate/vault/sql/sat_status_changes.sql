-- The satellite rows whose hash differs from the row before.
WITH candidates AS (
    SELECT *
    FROM ${sat_subscription_status}
    WHERE load_dts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY subscription_hk, load_dts
        ORDER BY hash_diff DESC, start_date DESC, cancelled_date DESC, status DESC, mrr_amount DESC, billing_cycle DESC) = 1
)
SELECT *
FROM candidates
QUALIFY hash_diff IS DISTINCT FROM lag(hash_diff) OVER (PARTITION BY subscription_hk ORDER BY load_dts)
