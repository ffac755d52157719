-- What the customers of twelve months before paid then and pay now.
WITH paid AS ${customer_month_mrr},
base AS (
    SELECT customer_id, customer_segment, last_day(month_end + INTERVAL 12 MONTH) AS month_end, mrr AS base_mrr FROM paid
)
SELECT strftime(month_end, '%Y-%m') AS month_key, base.customer_segment,
       count(*) AS base_customers, count(mrr) AS retained_customers,
       sum(base_mrr)::DECIMAL(28, 2) AS base_mrr_usd, coalesce(sum(mrr), 0)::DECIMAL(28, 2) AS current_mrr_usd,
       coalesce(sum(mrr), 0)::DOUBLE / sum(base_mrr)::DOUBLE AS net_retention,
       sum(least(base_mrr, coalesce(mrr, 0)))::DOUBLE / sum(base_mrr)::DOUBLE AS gross_retention
FROM base
LEFT JOIN paid USING (customer_id, month_end)
WHERE month_end <= DATE '2024-12-31'
GROUP BY ALL
