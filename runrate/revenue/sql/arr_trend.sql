-- Started MRR and ARR per month and tier, with the year to date and the year before.
WITH months AS (
    SELECT month_key, plan_tier, year_key::INTEGER AS year_no,
           coalesce(sum(total_mrr_usd), 0)::DECIMAL(28, 2) AS mrr, sum(total_arr_usd)::DECIMAL(28, 2) AS arr
    FROM ${mart_revenue_summary}
    WHERE month_key IS NOT NULL
    GROUP BY ALL
)
SELECT months.month_key, months.plan_tier, months.mrr AS started_mrr_usd, months.arr AS started_arr_usd,
       (sum(months.arr) OVER (PARTITION BY months.plan_tier, months.year_no ORDER BY months.month_key))::DECIMAL(28, 2)
           AS ytd_arr_usd,
       coalesce(earlier.arr, 0) AS prior_year_arr_usd,
       (months.arr - earlier.arr)::DOUBLE / nullif(earlier.arr, 0)::DOUBLE AS arr_growth
FROM months
LEFT JOIN months AS earlier
       ON earlier.plan_tier IS NOT DISTINCT FROM months.plan_tier
      AND earlier.year_no = months.year_no - 1 AND right(earlier.month_key, 2) = right(months.month_key, 2)
