-- The ARR mart against the staged annual prices, by year and plan.
WITH parts(year_key, plan_id, mart, active, inactive) AS (
    SELECT year_key, plan_id, total_arr_usd, 0, 0 FROM ${mart_arr}
    UNION ALL
    SELECT left(start_date::VARCHAR, 4), plan_id, 0,
           if(status = 'active', arr_amount, 0), if(status = 'active', 0, arr_amount)
    FROM ${typed_billing(raw_billing_subscriptions)}
    WHERE arr_amount IS NOT NULL
)
SELECT year_key, plan_id,
       sum(mart)::DECIMAL(28, 2) AS mart_arr_usd,
       sum(active)::DECIMAL(28, 2) AS active_arr_usd,
       sum(inactive)::DECIMAL(28, 2) AS inactive_arr_usd,
       sum(mart - active - inactive)::DECIMAL(28, 2) AS inflation_usd,
       sum(mart) = sum(active) AS passed
FROM parts
GROUP BY ALL
