-- Each staged subscription once for every contradiction among its status and dates.
SELECT problem, subscription_id, status, start_date, cancelled_date, trial_start_date, trial_end_date
FROM (
    SELECT *,
           start_date IS NULL AS no_start_date,
           status = 'cancelled' AND cancelled_date IS NULL AS cancelled_without_date,
           status = 'active' AND cancelled_date IS NOT NULL AS active_with_cancel_date,
           cancelled_date < start_date AS cancelled_before_start,
           trial_end_date < trial_start_date AS trial_reversed,
           trial_end_date > start_date AS trial_ends_after_start
    FROM ${stg_billing_subscriptions}
)
UNPIVOT (holds FOR problem IN (no_start_date, cancelled_without_date, active_with_cancel_date,
                               cancelled_before_start, trial_reversed, trial_ends_after_start))
WHERE holds
