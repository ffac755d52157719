-- The distinct satellite rows of the feed that have a load time.
SELECT DISTINCT * EXCLUDE delivery FROM ${satellite_by_delivery} WHERE delivery = 1 AND load_dts IS NOT NULL
