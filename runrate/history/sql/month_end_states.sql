-- Each subscription's version in force at each month end through December 2024.
SELECT *
FROM (
    SELECT *, unnest(generate_series(date_trunc('month', valid_from), TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS month
    FROM ${subscription_versions}
)
WHERE valid_to IS NULL OR valid_to >= month + INTERVAL 1 MONTH
