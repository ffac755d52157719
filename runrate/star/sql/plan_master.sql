-- One row per plan id: the greatest raw record.
SELECT *
FROM ${typed_plans(raw_plans)}
QUALIFY row_number() OVER (
    PARTITION BY plan_id
    ORDER BY record.plan_name DESC, record.plan_tier DESC, record.plan_category DESC,
             record.base_monthly_price_usd DESC, record.base_annual_price_usd DESC,
             record.max_seats DESC, record.created_at DESC) = 1
