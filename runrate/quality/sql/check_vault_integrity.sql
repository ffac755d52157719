-- The ten checks of the vault after both deliveries, with their numbers of offenders.
WITH hub AS MATERIALIZED ${hub_subscription},
satellite AS MATERIALIZED ${sat_subscription_status},
link AS MATERIALIZED ${link_subscription_user_plan},
fact AS MATERIALIZED ${vault_fct_events},
checks(check_no, table_name, check_name) AS (VALUES
    (1, 'hub_subscription', 'subscription_hk is unique'),
    (2, 'hub_subscription', 'subscription_hk is the hash of subscription_bk'),
    (3, 'sat_subscription_status', 'subscription_hk, load_dts is unique'),
    (4, 'sat_subscription_status', 'load_dts is not null'),
    (5, 'sat_subscription_status', 'subscription_hk is in hub_subscription'),
    (6, 'link_subscription_user_plan', 'subscription_hk, customer_hk, plan_hk is unique'),
    (7, 'link_subscription_user_plan', 'subscription_hk is in hub_subscription'),
    (8, 'vault_fct_events', 'subscription_id, event_date, event_type is unique'),
    (9, 'vault_fct_events', 'event_type is not null'),
    (10, 'vault_fct_events', 'subscription_id is in hub_subscription')
),
offenders(offended) AS (
    SELECT 1 FROM hub GROUP BY subscription_hk HAVING count(*) > 1
    UNION ALL SELECT 2 FROM hub WHERE subscription_hk IS DISTINCT FROM sha256(subscription_bk)
    UNION ALL SELECT 3 FROM satellite GROUP BY subscription_hk, load_dts HAVING count(*) > 1
    UNION ALL SELECT 4 FROM satellite WHERE load_dts IS NULL
    UNION ALL SELECT 5 FROM satellite ANTI JOIN hub USING (subscription_hk)
    UNION ALL SELECT 6 FROM link GROUP BY subscription_hk, customer_hk, plan_hk HAVING count(*) > 1
    UNION ALL SELECT 7 FROM link ANTI JOIN hub USING (subscription_hk)
    UNION ALL SELECT 8 FROM fact GROUP BY subscription_id, event_date, event_type HAVING count(event_type) > 1
    UNION ALL SELECT 9 FROM fact WHERE event_type IS NULL
    UNION ALL SELECT 10 FROM fact ANTI JOIN hub ON subscription_id = subscription_bk
)
SELECT checks.*, count(offended) AS failed_rows, count(offended) = 0 AS passed
FROM checks
LEFT JOIN offenders ON offended = check_no
GROUP BY ALL
