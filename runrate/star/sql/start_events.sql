-- The starts in the fact, with their periods.
SELECT *, left(event_date::VARCHAR, 4) AS year_key, left(event_date::VARCHAR, 7) AS month_key
FROM ${fct_subscription_events}
WHERE event_type <> 'cancellation'
