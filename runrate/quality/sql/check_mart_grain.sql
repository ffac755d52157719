-- The cells of the declared grain that have several rows in the revenue summary.
SELECT year_key, month_key, plan_tier, country_code, customer_segment, count(*) AS mart_rows,
       coalesce(sum(total_mrr_usd), 0)::DECIMAL(28, 2) AS total_mrr_usd
FROM ${mart_revenue_summary}
GROUP BY ALL
HAVING mart_rows > 1
