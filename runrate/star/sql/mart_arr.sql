-- Started ARR by year, plan and country.
WITH cells AS (
    SELECT year_key, plan_id, country_code, count(DISTINCT subscription_id) AS n, sum(arr_amount) AS arr
    FROM ${start_events}
    WHERE arr_amount IS NOT NULL
    GROUP BY ALL
)
SELECT year_key, plan_id, country_code, n AS active_subscription_count, arr::DECIMAL(28, 2) AS total_arr_usd,
       (sign(arr) * ((abs(arr * 200)::BIGINT + n) // nullif(2 * n, 0)) * 0.01)::DECIMAL(18, 2)
           AS avg_arr_per_subscription_usd,
       make_date(year_key::INTEGER, 12, 31) AS snapshot_date
FROM cells
