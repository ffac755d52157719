-- The vault's fact after the first delivery.
SELECT * EXCLUDE (load_dts, delivery, place)
FROM ${delivered_events}
WHERE delivery = 1 AND (place = 1 OR event_type IS NULL)
