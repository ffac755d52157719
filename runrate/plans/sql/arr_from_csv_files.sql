-- The ARR mart of the landed files. Each record counts as often as its id occurs.
WITH accepted AS (SELECT * FROM ${ingest_billing_csv} WHERE reject_reason IS NULL),
weighted AS (
    SELECT *, if(subscription_id IS NULL, 1, count(*) OVER (PARTITION BY subscription_id)) AS occurrences
    FROM ${typed_billing(accepted)}
),
cells AS (
    SELECT left(start_date::VARCHAR, 4) AS year_key, plan_id,
           count(DISTINCT subscription_id) AS n, sum(arr_amount * occurrences) AS arr
    FROM weighted
    WHERE arr_amount IS NOT NULL
    GROUP BY ALL
)
SELECT year_key, plan_id, NULL::VARCHAR AS country_code, n AS active_subscription_count,
       arr::DECIMAL(28, 2) AS total_arr_usd,
       (sign(arr) * ((abs(arr * 200)::BIGINT + n) // nullif(2 * n, 0)) * 0.01)::DECIMAL(18, 2)
           AS avg_arr_per_subscription_usd,
       make_date(year_key::INTEGER, 12, 31) AS snapshot_date
FROM cells
