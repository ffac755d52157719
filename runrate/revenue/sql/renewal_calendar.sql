-- The annual subscriptions that renew in each month of 2025.
WITH terms AS (
    SELECT *,
           (start_date + to_years((2024 - year(start_date))::INTEGER))::DATE AS term_start,
           (start_date + to_years((2025 - year(start_date))::INTEGER))::DATE AS renewal,
           renewal - term_start AS days,
           renewal - DATE '2025-01-01' AS days_left
    FROM ${live_at_report_date}
    WHERE annual_price_usd IS NOT NULL
)
SELECT strftime(renewal, '%Y-%m') AS renewal_month, customer_segment, count(*) AS subscriptions,
       count(DISTINCT customer_id) AS customers, sum(annual_price_usd)::DECIMAL(28, 2) AS renewing_arr_usd,
       sum(sign(annual_price_usd) * ((2 * abs(annual_price_usd * 100)::BIGINT * days_left + days) // (2 * days)) * 0.01)
           ::DECIMAL(28, 2) AS unearned_usd
FROM terms
GROUP BY ALL
