-- The least-squares line through 24 month ends of MRR, extended over 2025. 1150 is the sum of (t - 12.5)².
WITH points AS (
    SELECT plan_tier, country_code, date_diff('month', DATE '2022-12-01', month_end) AS t, coalesce(mrr_amount, 0) AS mrr
    FROM ${live_at_month_ends}
    WHERE month_end >= DATE '2023-01-01'
),
lines AS (
    SELECT plan_tier, country_code, sum(if(t = 24, mrr, 0))::DECIMAL(28, 2) AS last_mrr_usd,
           sum((t - 12.5) * mrr)::DOUBLE / 1150 AS slope, sum(mrr)::DOUBLE / 24 AS middle
    FROM points
    GROUP BY ALL
),
ahead AS (SELECT *, unnest(generate_series(25, 36)) AS t FROM lines)
SELECT plan_tier, country_code, printf('2025-%02d', t - 24) AS month_key, last_mrr_usd, slope AS monthly_trend_usd,
       greatest(middle + slope * (t - 12.5), 0) AS forecast_mrr_usd
FROM ahead
