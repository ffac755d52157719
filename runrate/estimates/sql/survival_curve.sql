-- The Kaplan-Meier curve per segment and kind of billing.
WITH observed AS (
    SELECT customer_segment, coalesce(billing_cycle = 'annual', false) AS is_annual,
           coalesce(cancelled_date <= DATE '2024-12-31', false) AS has_ended,
           (if(has_ended, cancelled_date, DATE '2024-12-31') - start_date)::INTEGER AS tenure_days
    FROM ${subscription_book}
    WHERE start_date <= DATE '2024-12-31' AND coalesce(cancelled_date >= start_date, true)
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY customer_segment, is_annual ORDER BY tenure_days DESC) AS at_risk FROM observed
),
steps AS (SELECT customer_segment, is_annual, tenure_days, at_risk, count(*) AS ended FROM ranked WHERE has_ended GROUP BY ALL)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY customer_segment, is_annual ORDER BY tenure_days) AS survival
FROM steps
