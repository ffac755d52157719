-- The ten customers with the most contracted ARR in each country and segment.
WITH customers AS (
    SELECT country_code, customer_segment, customer_id, count(*) AS annual_subscriptions,
           sum(annual_price_usd)::DECIMAL(28, 2) AS arr_usd
    FROM ${live_at_report_date}
    WHERE customer_id IS NOT NULL AND annual_price_usd > 0
    GROUP BY ALL
)
SELECT country_code, customer_segment, (row_number() OVER (peers ORDER BY arr_usd DESC, customer_id))::INTEGER AS place,
       customer_id, annual_subscriptions, arr_usd, arr_usd::DOUBLE / (sum(arr_usd) OVER peers)::DOUBLE AS group_share
FROM customers
WINDOW peers AS (PARTITION BY country_code, customer_segment)
QUALIFY place <= 10
