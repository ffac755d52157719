-- Each month's change in MRR by kind, from every customer's MRR in every month.
WITH paying AS (SELECT * FROM ${subscription_book} WHERE customer_id IS NOT NULL AND mrr_amount > 0),
months AS (
    SELECT generate_series(date_trunc('month', min(start_date)), DATE '2024-12-01', INTERVAL 1 MONTH) AS starts FROM paying
),
grid AS (
    SELECT customer_id, last_day(unnest((SELECT starts FROM months))) AS month_end
    FROM (SELECT DISTINCT customer_id FROM paying)
),
compared AS (
    SELECT month_end, coalesce(mrr, 0) AS paid, coalesce(lag(mrr) OVER history, 0) AS paid_before,
           count(mrr) OVER history > 1 AS has_paid_earlier
    FROM grid
    LEFT JOIN ${customer_month_mrr} USING (customer_id, month_end)
    WINDOW history AS (PARTITION BY customer_id ORDER BY month_end)
)
SELECT strftime(month_end, '%Y-%m') AS month_key,
       sum(paid_before)::DECIMAL(28, 2) AS opening_usd,
       sum(if(paid_before = 0 AND NOT has_paid_earlier, paid, 0))::DECIMAL(28, 2) AS new_usd,
       sum(if(paid_before = 0 AND has_paid_earlier, paid, 0))::DECIMAL(28, 2) AS reactivation_usd,
       sum(if(paid_before > 0 AND paid > paid_before, paid - paid_before, 0))::DECIMAL(28, 2) AS expansion_usd,
       sum(if(paid > 0 AND paid < paid_before, paid_before - paid, 0))::DECIMAL(28, 2) AS contraction_usd,
       sum(if(paid = 0, paid_before, 0))::DECIMAL(28, 2) AS churn_usd,
       sum(paid)::DECIMAL(28, 2) AS closing_usd
FROM compared
GROUP BY ALL
