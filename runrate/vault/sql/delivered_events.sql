-- The event of every staged row with a start date; `place` 1 is the latest of its key in its delivery.
WITH events AS (
    SELECT subscription_id, plan_code, country_code, start_date AS event_date,
           coalesce(MAP {'active': 'activated', 'trialing': 'trial_start'}[status], status) AS event_type,
           mrr_amount, mrr_amount AS mrr_delta, if(billing_cycle = 'annual', annual_price_usd, NULL) AS arr_amount,
           status = 'cancelled' AS is_churn, status = 'active' AS is_new_business, status, load_dts, delivery
    FROM ${staged_deliveries}
    WHERE start_date IS NOT NULL
)
SELECT * EXCLUDE status,
       row_number() OVER (
           PARTITION BY subscription_id, event_date, event_type, delivery
           ORDER BY load_dts DESC, mrr_amount DESC, arr_amount DESC, plan_code DESC, country_code DESC, status DESC) AS place
FROM events
