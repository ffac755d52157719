-- The status satellite after both deliveries.
SELECT * EXCLUDE delivery FROM ${satellite_by_delivery}
