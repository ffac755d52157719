-- How many days cancellations took to arrive, by month and source.
WITH arrivals AS (
    SELECT strftime(cancelled_date, '%Y-%m') AS cancel_month, record_source, load_dts,
           (load_dts::DATE - cancelled_date)::INTEGER AS days
    FROM billing_feed
    WHERE status = 'cancelled' AND subscription_id IS NOT NULL AND cancelled_date IS NOT NULL AND load_dts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subscription_id, cancelled_date ORDER BY load_dts, record_source NULLS FIRST) = 1
)
SELECT cancel_month, record_source, count(*) AS cancellations,
       count(*) FILTER (strftime(load_dts, '%Y-%m') > cancel_month) AS after_close,
       list(days ORDER BY days)[(50 * count(*) + 99) // 100] AS median_lag_days,
       list(days ORDER BY days)[(95 * count(*) + 99) // 100] AS p95_lag_days,
       max(days) AS max_lag_days
FROM arrivals
GROUP BY cancel_month, record_source
