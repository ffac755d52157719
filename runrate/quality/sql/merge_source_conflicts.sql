-- The merge keys that the second delivery repeats.
SELECT subscription_id, event_date, event_type,
       count(*) FILTER (delivery = 2) AS source_rows,
       count(DISTINCT (plan_code, country_code, mrr_amount, arr_amount)) FILTER (delivery = 2) AS variants,
       max(load_dts) FILTER (delivery = 2) AS last_load_dts,
       bool_or(delivery = 1) AS is_stored
FROM ${delivered_events}
WHERE event_type IS NOT NULL
GROUP BY ALL
HAVING source_rows > 1
