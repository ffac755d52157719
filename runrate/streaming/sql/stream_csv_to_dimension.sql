-- The latest record of each subscription in the landed files.
WITH accepted AS (SELECT * FROM ${ingest_billing_csv} WHERE reject_reason IS NULL)
SELECT subscription_id, customer_id, plan_id, status, billing_cycle, arr_amount AS annual_price_usd, mrr_amount,
       start_date, cancelled_date, updated_at, record.file_id AS file_id, record.line_no AS line_no
FROM ${typed_billing(accepted)}
WHERE subscription_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY subscription_id ORDER BY updated_at DESC, record.file_id DESC, record.line_no DESC) = 1
