-- The ARR of the annual subscriptions live at each year end.
WITH cells AS (
    SELECT month_end AS snapshot_date, plan_id, country_code, count(*) AS n, sum(annual_price_usd) AS arr
    FROM ${live_at_month_ends}
    WHERE month(month_end) = 12 AND billing_cycle = 'annual' AND annual_price_usd IS NOT NULL
    GROUP BY ALL
)
SELECT snapshot_date, plan_id, country_code, n AS live_subscriptions, arr::DECIMAL(28, 2) AS arr_usd,
       (sign(arr) * ((abs(arr * 200)::BIGINT + n) // (2 * n)) * 0.01)::DECIMAL(18, 2) AS avg_arr_usd
FROM cells
