-- Agreed prices against list prices, by plan and billing cycle.
WITH priced AS (
    SELECT plan_id, billing_cycle,
           if(billing_cycle = 'annual', annual_price_usd, mrr_amount) AS price,
           if(billing_cycle = 'annual', base_annual_price_usd, base_monthly_price_usd) AS list_price_usd
    FROM ${subscription_book}
    JOIN ${plan_master} USING (plan_id)
    WHERE billing_cycle IN ('monthly', 'annual')
)
SELECT plan_id, billing_cycle, list_price_usd, count(*) AS subscriptions,
       count(*) FILTER (price < list_price_usd) AS below_list, count(*) FILTER (price > list_price_usd) AS above_list,
       sum(list_price_usd - price)::DECIMAL(28, 2) AS discount_usd,
       list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price_usd
FROM priced
WHERE price IS NOT NULL AND list_price_usd > 0
GROUP BY plan_id, billing_cycle, list_price_usd
