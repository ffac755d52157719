-- The event fact.
WITH flagged AS (
    SELECT *, trial_end_date IS NOT NULL AS had_trial, cancelled_date IS NOT NULL AS was_cancelled
    FROM ${typed_billing(raw_billing_subscriptions)}
)
SELECT * FROM ${joined_events(flagged)}
