-- The billing rows by the outcome of the screen and by start year.
WITH good_customers AS (
    SELECT customer_id FROM ${dim_customers} GROUP BY ALL HAVING count(*) = 1 AND max(country_code) IS NOT NULL
),
good_plans AS (SELECT plan_id FROM ${dim_plans} GROUP BY ALL HAVING count(*) = 1 AND max(plan_tier) IS NOT NULL),
screened AS (
    SELECT billing.*,
           CASE WHEN subscription_id IS NULL THEN 'missing_id'
                WHEN count(*) OVER (PARTITION BY subscription_id) > 1 THEN 'repeated_id'
                WHEN billing_cycle NOT IN ('monthly', 'annual') THEN 'bad_cycle'
                WHEN billing_cycle = 'annual' AND annual_price_usd IS NULL THEN 'missing_price'
                WHEN good_customers.customer_id IS NULL THEN 'bad_customer'
                WHEN good_plans.plan_id IS NULL THEN 'bad_plan'
                ELSE 'published' END AS outcome
    FROM ${typed_billing(raw_billing_subscriptions)} AS billing
    LEFT JOIN good_customers ON good_customers.customer_id = billing.customer_id
    LEFT JOIN good_plans ON good_plans.plan_id = billing.plan_id
)
SELECT outcome, year(start_date)::INTEGER AS start_year, count(*) AS billing_rows,
       if(outcome = 'published', count(*) + count(cancelled_date), 0) AS events,
       coalesce(sum(mrr_amount), 0)::DECIMAL(28, 2) AS mrr_usd
FROM screened
GROUP BY outcome, start_year
