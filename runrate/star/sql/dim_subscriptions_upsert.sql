-- The type 1 dimension after the second extract, and what that did to each row.
SELECT subscription_id, customer_id, plan_id, status, billing_cycle, arr_amount AS annual_price_usd, mrr_amount,
       start_date, cancelled_date, updated_at,
       CASE WHEN NOT is_update THEN 'kept' WHEN extracts = 1 THEN 'inserted' ELSE 'updated' END AS change_type
FROM ${updated_billing}
