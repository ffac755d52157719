-- The size of each table that the close publishes.
SELECT 'subscription_book' AS table_name, count(*) AS row_count FROM ${subscription_book}
UNION ALL SELECT 'arr_at_year_end', count(*) FROM ${arr_at_year_end}
UNION ALL SELECT 'normalized_arr', count(*) FROM ${normalized_arr}
UNION ALL SELECT 'renewal_calendar', count(*) FROM ${renewal_calendar}
UNION ALL SELECT 'deferred_revenue_schedule', count(*) FROM ${deferred_revenue_schedule}
UNION ALL SELECT 'mrr_movements', count(*) FROM ${mrr_movements}
UNION ALL SELECT 'net_revenue_retention', count(*) FROM ${net_revenue_retention}
UNION ALL SELECT 'monthly_churn_rate', count(*) FROM ${monthly_churn_rate}
UNION ALL SELECT 'cohort_retention', count(*) FROM ${cohort_retention}
