-- All amounts of each start year and billing cycle in order, among which the quantiles are estimated.
SELECT year(start_date) AS start_year, billing_cycle, list(mrr_amount ORDER BY mrr_amount) AS amounts
FROM ${dim_subscriptions}
WHERE mrr_amount IS NOT NULL
GROUP BY ALL
