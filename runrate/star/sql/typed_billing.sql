-- Each record of a raw billing extract with its typed and priced columns; `record` keeps the raw cells.
WITH cells AS (
    SELECT record,
           if(trim(id, ' ') <> '', id, NULL) AS subscription_id,
           if(trim(customer_id, ' ') <> '', customer_id, NULL) AS customer_id,
           if(trim(plan_id, ' ') <> '', plan_id, NULL) AS plan_id,
           if(trim(status, ' ') <> '', status, NULL) AS status,
           if(trim(billing_cycle, ' ') <> '', billing_cycle, NULL) AS billing_cycle,
           try_cast(regexp_extract(COLUMNS('.*_usd$'), '^ *(-?[0-9]{1,12}(\.[0-9]+)?) *$', 1) AS DECIMAL(18, 2)),
           try_cast(regexp_extract(regexp_replace(COLUMNS('.*_date$'), '^ *0000', ''),
                                   '^ *([0-9]{4}-[0-9]{2}-[0-9]{2}) *$', 1) AS DATE),
           try_cast(regexp_extract(regexp_replace(COLUMNS('.*_at$'), '^ *0000', ''),
                                   '^ *([0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}) *$', 1) AS TIMESTAMP)
    FROM $source AS record
),
filled AS (
    SELECT * REPLACE (coalesce(annual_price_usd, 12 * monthly_price_usd)::DECIMAL(18, 2) AS annual_price_usd),
           annual_price_usd AS stated_annual_usd
    FROM cells
)
SELECT *,
       if(billing_cycle = 'annual', annual_price_usd, NULL) AS arr_amount,
       if(billing_cycle = 'annual',
          sign(annual_price_usd) * ((abs(annual_price_usd * 100)::BIGINT + 6) // 12) * 0.01,
          monthly_price_usd)::DECIMAL(18, 2) AS mrr_amount
FROM filled
