-- The latest typed record of each subscription in one raw extract; a tie goes to the greatest raw record.
SELECT *
FROM ${typed_billing($source)}
WHERE subscription_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY subscription_id
    ORDER BY updated_at DESC, record.customer_id DESC, record.plan_id DESC, record.status DESC,
             record.billing_cycle DESC, record.monthly_price_usd DESC, record.annual_price_usd DESC,
             record.start_date DESC, record.cancelled_date DESC, record.trial_start_date DESC,
             record.trial_end_date DESC, record.created_at DESC) = 1
