-- The subscriptions on which the billing extract and the feed disagree.
SELECT subscription_id,
       CASE WHEN feed.subscription_id IS NULL THEN 'extract_only'
            WHEN book.subscription_id IS NULL THEN 'feed_only'
            WHEN book.status IS DISTINCT FROM feed.status THEN 'status_differs'
            WHEN plan_id IS DISTINCT FROM plan_code THEN 'plan_differs'
            WHEN customer_id IS DISTINCT FROM user_id THEN 'customer_differs'
            WHEN feed.status = 'active' AND book.mrr_amount IS DISTINCT FROM feed.mrr_amount THEN 'mrr_differs'
       END AS finding,
       book.status AS extract_status, feed.status AS feed_status, plan_id AS extract_plan, plan_code AS feed_plan,
       book.mrr_amount AS extract_mrr, feed.mrr_amount AS feed_mrr
FROM ${subscription_book} AS book
FULL JOIN (SELECT * FROM ${subscription_versions} WHERE is_current) AS feed USING (subscription_id)
WHERE finding IS NOT NULL
