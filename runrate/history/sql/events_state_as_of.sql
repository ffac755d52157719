-- The version in force when each subscription started and when it was cancelled.
WITH book AS ${subscription_book},
events(subscription_id, event_kind, event_date, current_mrr, cutoff) AS (
    SELECT subscription_id, 'start', start_date, mrr_amount, start_date + INTERVAL 1 DAY FROM book
    UNION ALL
    SELECT subscription_id, 'cancellation', cancelled_date, mrr_amount, cancelled_date FROM book
)
SELECT events.* EXCLUDE cutoff, valid_from AS version_from, status AS status_then, plan_code AS plan_then,
       mrr_amount AS mrr_then
FROM events
LEFT JOIN ${subscription_versions} AS versions
       ON versions.subscription_id = events.subscription_id
      AND valid_from < cutoff AND coalesce(valid_to, 'infinity') >= cutoff
WHERE event_date IS NOT NULL
