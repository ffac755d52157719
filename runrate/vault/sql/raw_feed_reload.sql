-- What each delivery holds per load month.
SELECT load_no, strftime(load_dts, '%Y-%m') AS load_month, count(*) AS row_count,
       count(DISTINCT subscription_id) AS subscriptions, min(load_dts) AS first_load_dts, max(load_dts) AS last_load_dts
FROM (SELECT *, 1 AS load_no FROM billing_feed UNION ALL SELECT *, 2 FROM billing_feed_delta)
GROUP BY ALL
