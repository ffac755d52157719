-- The vault's fact after both deliveries.
SELECT * EXCLUDE (load_dts, delivery, place)
FROM ${delivered_events}
QUALIFY event_type IS NULL
     OR row_number() OVER (PARTITION BY subscription_id, event_date, event_type ORDER BY delivery DESC, place) = 1
