-- Each combination of subscription, customer and plan as it was first seen.
SELECT sha256(subscription_id) AS subscription_hk, sha256(user_id) AS customer_hk, sha256(plan_code) AS plan_hk, load_dts
FROM ${staged_deliveries}
WHERE user_id IS NOT NULL AND plan_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subscription_id, user_id, plan_code ORDER BY delivery, load_dts) = 1
