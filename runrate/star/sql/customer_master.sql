-- One row per customer id: the greatest raw record.
SELECT *
FROM ${typed_customers(raw_customers)}
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY record.customer_name DESC, record.country_code DESC, record.customer_segment DESC,
             record.industry DESC, record.created_at DESC) = 1
