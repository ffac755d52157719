-- Each subscription of the book once for every month end through December 2024 at which it is live.
SELECT *
FROM (
    SELECT *, last_day(unnest(generate_series(date_trunc('month', start_date), DATE '2024-12-01', INTERVAL 1 MONTH))) AS month_end
    FROM ${subscription_book}
)
WHERE cancelled_date IS NULL OR cancelled_date > month_end
