-- The customer dimension after the second delivery, and what that did to each row.
WITH stored AS ${dim_customers},
accepted AS (
    SELECT * EXCLUDE record
    FROM ${typed_customers(raw_customer_updates)}
    WHERE customer_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
)
SELECT *, 'kept' AS change_type FROM stored ANTI JOIN accepted USING (customer_id)
UNION ALL
SELECT accepted.*, 'updated' FROM stored JOIN accepted USING (customer_id)
UNION ALL
SELECT *, 'inserted' FROM accepted ANTI JOIN stored USING (customer_id)
