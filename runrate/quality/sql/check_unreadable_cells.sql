-- Blank, readable and unreadable cells of each typed raw column.
WITH columns(table_name, names) AS (VALUES
    ('raw_billing_subscriptions', ['monthly_price_usd', 'annual_price_usd', 'start_date', 'cancelled_date',
                                   'trial_start_date', 'trial_end_date', 'created_at', 'updated_at']),
    ('raw_customers', ['created_at']),
    ('raw_plans', ['base_monthly_price_usd', 'base_annual_price_usd', 'max_seats', 'created_at'])
),
records(table_name, raw, typed) AS (
    SELECT 'raw_billing_subscriptions',
           [record.monthly_price_usd, record.annual_price_usd, record.start_date, record.cancelled_date,
            record.trial_start_date, record.trial_end_date, record.created_at, record.updated_at],
           [monthly_price_usd::VARCHAR, stated_annual_usd::VARCHAR, start_date::VARCHAR, cancelled_date::VARCHAR,
            trial_start_date::VARCHAR, trial_end_date::VARCHAR, created_at::VARCHAR, updated_at::VARCHAR]
    FROM ${typed_billing(raw_billing_subscriptions)}
    UNION ALL
    SELECT 'raw_customers', [record.created_at], [created_at::VARCHAR] FROM ${typed_customers(raw_customers)}
    UNION ALL
    SELECT 'raw_plans',
           [record.base_monthly_price_usd, record.base_annual_price_usd, record.max_seats, record.created_at],
           [base_monthly_price_usd::VARCHAR, base_annual_price_usd::VARCHAR, max_seats::VARCHAR, created_at::VARCHAR]
    FROM ${typed_plans(raw_plans)}
),
cells AS (
    SELECT table_name, raw IS NOT NULL AS present, unnest(names) AS column_name, unnest(raw) AS cell, unnest(typed) AS parsed
    FROM columns
    LEFT JOIN records USING (table_name)
),
kinds AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name, cell) AS frequency,
           CASE WHEN parsed IS NOT NULL THEN 'readable' WHEN trim(cell, ' ') <> '' THEN 'unreadable'
                WHEN present THEN 'blank' END AS kind
    FROM cells
)
SELECT table_name, column_name,
       count(*) FILTER (kind = 'blank') AS blank_cells,
       count(*) FILTER (kind = 'readable') AS readable_cells,
       count(*) FILTER (kind = 'unreadable') AS unreadable_cells,
       first(cell ORDER BY frequency DESC, cell) FILTER (kind = 'unreadable') AS commonest_unreadable
FROM kinds
GROUP BY ALL
