-- What became of the first trials of each month and plan.
WITH versions AS ${subscription_versions},
trials AS (
    SELECT DISTINCT ON (subscription_id) subscription_id, valid_from AS trial_at, plan_code
    FROM versions
    WHERE status = 'trialing'
    ORDER BY valid_from
),
afterwards AS (SELECT versions.* FROM versions JOIN trials USING (subscription_id) WHERE valid_from > trial_at),
conversions AS (
    SELECT DISTINCT ON (subscription_id) subscription_id, true AS paid, mrr_amount
    FROM afterwards
    WHERE status = 'active'
    ORDER BY valid_from
),
endings AS (SELECT DISTINCT subscription_id, true AS ended FROM afterwards WHERE status = 'cancelled')
SELECT strftime(trial_at, '%Y-%m') AS trial_month, plan_code, count(*) AS trials, count(paid) AS converted,
       count(*) FILTER (paid IS NULL AND ended) AS lapsed,
       count(*) FILTER (paid IS NULL AND ended IS NULL) AS undecided,
       count(paid) / count(*) AS conversion_rate,
       coalesce(sum(mrr_amount), 0)::DECIMAL(28, 2) AS converted_mrr_usd
FROM trials
LEFT JOIN conversions USING (subscription_id)
LEFT JOIN endings USING (subscription_id)
GROUP BY ALL
