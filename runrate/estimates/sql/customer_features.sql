-- The features on which customers are clustered.
SELECT customer_id, ln(count(*)) AS log_subscriptions,
       ln(1 + coalesce(sum(mrr_amount) FILTER (mrr_amount > 0), 0)::DOUBLE) AS log_mrr,
       count(*) FILTER (billing_cycle = 'annual') / count(*) AS annual_share,
       count(cancelled_date) / count(*) AS cancelled_share
FROM ${subscription_book}
WHERE customer_id IS NOT NULL
GROUP BY ALL
