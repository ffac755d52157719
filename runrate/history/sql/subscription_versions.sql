-- One state per subscription and load time, with the range in which it held.
WITH winners AS (
    SELECT *
    FROM ${vault_stage}
    WHERE load_dts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY subscription_id, load_dts
        ORDER BY user_id DESC, plan_code DESC, status DESC, billing_cycle DESC, annual_price_usd DESC, mrr_amount DESC,
                 start_date DESC, cancelled_date DESC, country_code DESC) = 1
)
SELECT subscription_id, (row_number() OVER history)::INTEGER AS version_no, load_dts AS valid_from,
       lead(load_dts) OVER history AS valid_to, lead(load_dts) OVER history IS NULL AS is_current,
       * EXCLUDE (subscription_id, record_source, load_dts)
FROM winners
WINDOW history AS (PARTITION BY subscription_id ORDER BY load_dts)
