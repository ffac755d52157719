-- The events that lacked a country, with the one that late customer records give them.
WITH late AS (
    SELECT customer_id, max(country_code) AS country_code FROM ${typed_customers(raw_customer_updates)} GROUP BY ALL
)
SELECT event_id, customer_id, event_date, mrr_delta, late.country_code, late.country_code IS NOT NULL AS resolved
FROM ${fct_subscription_events} AS event
LEFT JOIN late USING (customer_id)
WHERE event.country_code IS NULL
