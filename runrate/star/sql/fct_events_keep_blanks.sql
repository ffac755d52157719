-- The event fact when any raw cell that is not null counts as a date.
WITH flagged AS (
    SELECT *, record.trial_end_date IS NOT NULL AS had_trial, record.cancelled_date IS NOT NULL AS was_cancelled
    FROM ${typed_billing(raw_billing_subscriptions)}
)
SELECT * FROM ${joined_events(flagged)}
