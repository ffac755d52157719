-- The summary cells that differ between a build from the first extract and a rebuild from both.
WITH first_rows AS (
    SELECT *, false AS had_trial, false AS was_cancelled FROM ${latest_billing(raw_billing_subscriptions)}
),
second_rows AS (SELECT *, false AS had_trial, false AS was_cancelled FROM ${updated_billing}),
first_starts AS ${joined_events(first_rows)},
second_starts AS ${joined_events(second_rows)},
states AS (
    SELECT *, false AS later FROM ${summary_cells(first_starts)}
    UNION ALL
    SELECT *, true FROM ${summary_cells(second_starts)}
)
SELECT * FROM ${restated_cells(states)}
