-- The feed's rows and faults per load day and source.
WITH faults AS (
    SELECT load_dts::DATE AS load_date, record_source,
           subscription_id IS NULL AS no_id, start_date IS NULL AS no_start,
           billing_cycle NOT IN ('monthly', 'annual') AS other_cycle,
           billing_cycle = 'annual' AND annual_price_usd IS NULL AS no_price
    FROM billing_feed
)
SELECT load_date, record_source, count(*) AS row_count,
       count(*) FILTER (no_id) AS missing_id, count(*) FILTER (no_start) AS missing_start,
       count(*) FILTER (other_cycle) AS bad_cycle, count(*) FILTER (no_price) AS missing_annual_price,
       count(*) FILTER (no_id OR no_start OR other_cycle OR no_price) AS bad_rows
FROM faults
GROUP BY ALL
