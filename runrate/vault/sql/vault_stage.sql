-- The staged first delivery.
SELECT * FROM ${staged_feed(billing_feed)}
