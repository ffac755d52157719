-- The customer master after a trip through CSV: only empty strings change.
SELECT nullif(COLUMNS(*), '') FROM raw_customers
