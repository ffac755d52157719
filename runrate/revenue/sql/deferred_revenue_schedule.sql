-- Annual billings and their recognition, from one row per subscription, term and month of the term.
WITH anniversaries AS (
    SELECT *, (start_date + to_years(unnest(range(2025 - year(start_date)))::INTEGER))::DATE AS billed_on
    FROM ${subscription_book}
    WHERE annual_price_usd IS NOT NULL
),
instalments AS (
    SELECT *, unnest(range(12))::INTEGER AS part
    FROM anniversaries
    WHERE cancelled_date IS NULL OR cancelled_date > billed_on
),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(billed_on)), DATE '2024-12-01', INTERVAL 1 MONTH)) AS month
    FROM instalments
),
flows AS (
    SELECT month, count(*) FILTER (part = 0) AS billed_terms,
           coalesce(sum(annual_price_usd) FILTER (part = 0), 0) AS billed,
           coalesce(sum(if(part = 11, annual_price_usd - 11 * mrr_amount, mrr_amount)), 0) AS recognized
    FROM months
    LEFT JOIN instalments ON date_trunc('month', billed_on) + to_months(part) = month
    GROUP BY ALL
)
SELECT strftime(month, '%Y-%m') AS month_key, billed_terms, billed::DECIMAL(28, 2) AS billed_usd,
       recognized::DECIMAL(28, 2) AS recognized_usd,
       (sum(billed - recognized) OVER (ORDER BY month))::DECIMAL(28, 2) AS deferred_usd
FROM flows
