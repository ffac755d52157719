-- The summary cells that differ between a build with the first plan dimension and one with the merged one.
WITH latest AS (
    SELECT *, false AS had_trial, false AS was_cancelled FROM ${latest_billing(raw_billing_subscriptions)}
),
accepted AS (
    SELECT * EXCLUDE record
    FROM ${typed_plans(raw_plan_updates)}
    WHERE plan_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY plan_id) = 1
),
merged AS (
    SELECT * FROM ${dim_plans} ANTI JOIN accepted USING (plan_id)
    UNION ALL
    SELECT accepted.* FROM accepted LEFT JOIN ${dim_plans} USING (plan_id)
),
first_starts AS ${joined_events(latest)},
second_starts AS (
    SELECT event.*, country_code, customer_segment, plan_tier, plan_category
    FROM ${plain_events(latest)} AS event
    LEFT JOIN ${dim_customers} USING (customer_id)
    LEFT JOIN merged USING (plan_id)
),
states AS (
    SELECT *, false AS later FROM ${summary_cells(first_starts)}
    UNION ALL
    SELECT *, true FROM ${summary_cells(second_starts)}
)
SELECT * FROM ${restated_cells(states)}
