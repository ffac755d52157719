-- Plain events joined with every matching row of the three dimensions.
SELECT event.*, country_code, customer_segment, plan_tier, plan_category
FROM ${plain_events($source)} AS event
LEFT JOIN (SELECT subscription_id FROM $source) USING (subscription_id)
LEFT JOIN ${dim_customers} USING (customer_id)
LEFT JOIN ${dim_plans} USING (plan_id)
