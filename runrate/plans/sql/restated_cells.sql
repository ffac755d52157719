-- The cells that differ between two revenue summaries, given as one table with the flag `later`.
WITH cells AS (
    SELECT year_key, month_key, plan_tier, plan_category, country_code, customer_segment,
           CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(later) THEN 'added' ELSE 'removed' END AS change_type,
           max(active_subscriptions) FILTER (NOT later) AS subscriptions_before,
           max(active_subscriptions) FILTER (later) AS subscriptions_after,
           max(total_mrr_usd) FILTER (NOT later) AS mrr_before,
           max(total_mrr_usd) FILTER (later) AS mrr_after,
           max(total_arr_usd) FILTER (NOT later) AS arr_before,
           max(total_arr_usd) FILTER (later) AS arr_after
    FROM $source
    GROUP BY ALL
)
SELECT *
FROM cells
WHERE (subscriptions_before, mrr_before, arr_before) IS DISTINCT FROM (subscriptions_after, mrr_after, arr_after)
