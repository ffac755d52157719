-- Each subscription as it was first seen, in the first delivery that holds it.
SELECT sha256(subscription_id) AS subscription_hk, subscription_id AS subscription_bk, load_dts, record_source
FROM ${staged_deliveries}
QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY delivery, load_dts, record_source NULLS FIRST) = 1
