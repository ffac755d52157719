-- The versions that differ from the one before under the same change hash.
WITH hashed AS (
    SELECT *, sha256(concat_ws('|', status, mrr_amount::VARCHAR, billing_cycle, annual_price_usd::VARCHAR)) AS hash_diff
    FROM ${subscription_versions}
)
SELECT subscription_id, later.valid_from AS load_dts, earlier.valid_from AS previous_load_dts, hash_diff,
       concat_ws(',',
                 if(later.annual_price_usd IS DISTINCT FROM earlier.annual_price_usd, 'annual_price_usd', NULL),
                 if(later.billing_cycle IS DISTINCT FROM earlier.billing_cycle, 'billing_cycle', NULL),
                 if(later.cancelled_date IS DISTINCT FROM earlier.cancelled_date, 'cancelled_date', NULL),
                 if(later.country_code IS DISTINCT FROM earlier.country_code, 'country_code', NULL),
                 if(later.mrr_amount IS DISTINCT FROM earlier.mrr_amount, 'mrr_amount', NULL),
                 if(later.plan_code IS DISTINCT FROM earlier.plan_code, 'plan_code', NULL),
                 if(later.start_date IS DISTINCT FROM earlier.start_date, 'start_date', NULL),
                 if(later.status IS DISTINCT FROM earlier.status, 'status', NULL),
                 if(later.user_id IS DISTINCT FROM earlier.user_id, 'user_id', NULL)) AS changed_columns
FROM hashed AS later
JOIN hashed AS earlier USING (subscription_id, hash_diff)
WHERE later.version_no = earlier.version_no + 1 AND changed_columns <> ''
