-- The customer dimension.
SELECT * EXCLUDE record FROM ${typed_customers(raw_customers)}
