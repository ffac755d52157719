-- What each customer pays at each month end at which they pay anything.
SELECT customer_id, customer_segment, month_end, sum(mrr_amount) AS mrr
FROM ${live_at_month_ends}
WHERE customer_id IS NOT NULL AND mrr_amount > 0
GROUP BY ALL
