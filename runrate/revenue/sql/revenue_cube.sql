-- Started subscriptions, MRR and ARR for every subset of the five axes.
WITH cells AS (
    SELECT grouping(year_key, plan_tier, plan_category, country_code, customer_segment)::INTEGER AS total_mask,
           year_key, plan_tier, plan_category, country_code, customer_segment,
           count(DISTINCT subscription_id) AS subscriptions,
           coalesce(sum(mrr_amount), 0)::DECIMAL(28, 2) AS total_mrr_usd,
           coalesce(sum(arr_amount), 0)::DECIMAL(28, 2) AS total_arr_usd,
           count(DISTINCT subscription_id) FILTER (arr_amount IS NOT NULL) AS n
    FROM ${start_events}
    GROUP BY CUBE (year_key, plan_tier, plan_category, country_code, customer_segment)
    HAVING count(*) > 0
)
SELECT * EXCLUDE n,
       (sign(total_arr_usd) * ((abs(total_arr_usd * 200)::BIGINT + n) // nullif(2 * n, 0)) * 0.01)::DECIMAL(18, 2) AS avg_arr_usd
FROM cells
