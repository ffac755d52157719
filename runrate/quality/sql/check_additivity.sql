-- Each additive measure per year, summed over its mart and computed straight from the fact.
WITH starts AS ${start_events},
annual AS (SELECT * FROM starts WHERE arr_amount IS NOT NULL),
arr AS ${mart_arr},
summary AS ${mart_revenue_summary},
parts(mart_name, measure_name, year_key, in_mart, in_fact) AS (
    SELECT 'mart_arr', 'active_subscription_count', year_key, active_subscription_count, 0 FROM arr
    UNION ALL SELECT 'mart_arr', 'total_arr_usd', year_key, total_arr_usd, 0 FROM arr
    UNION ALL SELECT 'mart_revenue_summary', 'active_subscriptions', year_key, active_subscriptions, 0 FROM summary
    UNION ALL SELECT 'mart_revenue_summary', 'total_mrr_usd', year_key, total_mrr_usd, 0 FROM summary
    UNION ALL SELECT 'mart_revenue_summary', 'total_arr_usd', year_key, total_arr_usd, 0 FROM summary
    UNION ALL SELECT 'mart_arr', 'active_subscription_count', year_key, 0, count(DISTINCT subscription_id)
              FROM annual GROUP BY year_key
    UNION ALL SELECT 'mart_arr', 'total_arr_usd', year_key, 0, arr_amount FROM annual
    UNION ALL SELECT 'mart_revenue_summary', 'active_subscriptions', year_key, 0, count(DISTINCT subscription_id)
              FROM starts GROUP BY year_key
    UNION ALL SELECT 'mart_revenue_summary', 'total_mrr_usd', year_key, 0, mrr_amount FROM starts
    UNION ALL SELECT 'mart_revenue_summary', 'total_arr_usd', year_key, 0, arr_amount FROM starts
)
SELECT mart_name, measure_name, year_key,
       sum(in_mart)::DECIMAL(28, 2) AS mart_total, sum(in_fact)::DECIMAL(28, 2) AS fact_total,
       (mart_total - fact_total)::DECIMAL(28, 2) AS difference, mart_total = fact_total AS passed
FROM parts
GROUP BY mart_name, measure_name, year_key
