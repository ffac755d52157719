-- The latest typed record of each subscription over both extracts, and how many of the two hold its id.
SELECT *, count(*) OVER (PARTITION BY subscription_id) AS extracts
FROM (
    SELECT *, false AS is_update FROM ${latest_billing(raw_billing_subscriptions)}
    UNION ALL
    SELECT *, true FROM ${latest_billing(raw_billing_updates)}
)
QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY updated_at DESC, is_update DESC) = 1
