-- The subscription dimension with the country of each row's customer.
SELECT subscriptions.* EXCLUDE country_code, customers.country_code
FROM ${dim_subscriptions} AS subscriptions
LEFT JOIN ${customer_master} AS customers USING (customer_id)
