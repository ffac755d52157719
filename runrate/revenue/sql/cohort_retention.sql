-- What is left of each cohort at each age.
WITH aged AS (
    SELECT *, unnest(generate_series(0, date_diff('month', start_date, DATE '2024-12-31')))::INTEGER AS age_months
    FROM ${subscription_book}
    WHERE start_date <= DATE '2024-12-31'
),
marked AS (SELECT *, coalesce(cancelled_date > last_day(start_date + to_months(age_months)), true) AS stays FROM aged)
SELECT strftime(start_date, '%Y-%m') AS cohort_month, coalesce(billing_cycle = 'annual', false) AS is_annual, age_months,
       count(*) AS cohort_size, count(*) FILTER (stays) AS retained,
       coalesce(sum(mrr_amount) FILTER (stays), 0)::DECIMAL(28, 2) AS retained_mrr_usd,
       count(*) FILTER (stays) / count(*) AS retention
FROM marked
GROUP BY ALL
