-- The subscriptions of the book that are live on 31 December 2024.
SELECT *
FROM ${subscription_book}
WHERE start_date <= DATE '2024-12-31' AND (cancelled_date IS NULL OR cancelled_date > DATE '2024-12-31')
