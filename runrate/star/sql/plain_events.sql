-- The events of typed billing records that say whether they `had_trial` and `was_cancelled`, before any join.
SELECT subscription_id || kind.suffix AS event_id, subscription_id, customer_id, plan_id,
       if(kind.ends, cancelled_date, start_date) AS event_date,
       if(kind.ends, 'cancellation', if(had_trial, 'trial_conversion', 'new_subscription')) AS event_type,
       billing_cycle, mrr_amount, arr_amount,
       if(kind.ends, -mrr_amount, mrr_amount) AS mrr_delta
FROM $source
JOIN (VALUES ('_new', false), ('_cancel', true)) AS kind(suffix, ends) ON was_cancelled OR NOT kind.ends
