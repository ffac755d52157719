-- The repeated keys of the dimensions and the fact.
WITH keyed(table_name, key_value, content) AS (
    SELECT 'dim_subscriptions', subscription_id, stored::VARCHAR FROM ${dim_subscriptions} AS stored
    UNION ALL SELECT 'dim_customers', customer_id, stored::VARCHAR FROM ${dim_customers} AS stored
    UNION ALL SELECT 'dim_plans', plan_id, stored::VARCHAR
              FROM (SELECT * EXCLUDE (max_seats, created_at) FROM ${dim_plans}) AS stored
    UNION ALL SELECT 'fct_subscription_events', event_id, stored::VARCHAR FROM ${fct_subscription_events} AS stored
)
SELECT table_name, key_value, count(*) AS occurrences, count(DISTINCT content) AS variants
FROM keyed
GROUP BY ALL
HAVING count(*) > 1
