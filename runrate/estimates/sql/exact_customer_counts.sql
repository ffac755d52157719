-- The true numbers of paying accounts, which the sketches estimate.
WITH paying AS (
    SELECT strftime(load_dts, '%Y') AS year_key, strftime(load_dts, '%Y-%m') AS month_key, country_code, user_id
    FROM billing_feed
    WHERE status = 'active' AND user_id IS NOT NULL AND load_dts IS NOT NULL
),
placed(rollup_level, period_key, country_code, user_id) AS (
    SELECT 'month_country', month_key, country_code, user_id FROM paying
    UNION ALL SELECT 'year_country', year_key, country_code, user_id FROM paying
    UNION ALL SELECT 'year', year_key, NULL, user_id FROM paying
    UNION ALL SELECT 'total', NULL, NULL, user_id FROM paying
)
SELECT rollup_level, period_key, country_code, count(*) AS row_count, count(DISTINCT user_id) AS customers
FROM placed
GROUP BY ALL
