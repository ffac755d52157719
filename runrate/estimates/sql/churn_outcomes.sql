-- The subscriptions that are scored for 2024, and whether they were cancelled in it.
SELECT subscription_id, coalesce(year(cancelled_date) = 2024, false) AS churned
FROM ${subscription_book}
WHERE start_date <= DATE '2023-12-31' AND coalesce(cancelled_date > DATE '2023-12-31', true)
