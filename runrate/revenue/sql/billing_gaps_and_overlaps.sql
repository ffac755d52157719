-- The runs of live days of annual subscriptions that no invoice covers, or several do, found day by day.
WITH terms AS (
    SELECT subscription_id, term_start,
           least(term_end, (SELECT min(unused_from) FROM billing_refunds WHERE invoice_id = invoice.invoice_id)) AS until
    FROM billing_invoices AS invoice
    WHERE term_end > term_start
),
days AS (
    SELECT subscription_id, annual_price_usd,
           unnest(range(greatest(start_date, first_term), least(cancelled_date, DATE '2025-01-01'), INTERVAL 1 DAY))::DATE
               AS day
    FROM ${subscription_book}
    LEFT JOIN (SELECT subscription_id, min(term_start) AS first_term FROM terms GROUP BY ALL) USING (subscription_id)
    WHERE annual_price_usd IS NOT NULL AND start_date IS NOT NULL
),
findings AS (
    SELECT days.*, if(count(term_start) = 0, 'unbilled', 'overbilled') AS finding
    FROM days
    LEFT JOIN terms ON terms.subscription_id = days.subscription_id AND day >= term_start AND day < until
    GROUP BY days.subscription_id, annual_price_usd, day
    HAVING count(term_start) <> 1
),
runs AS (
    SELECT *, day - row_number() OVER (PARTITION BY subscription_id, finding ORDER BY day)::INTEGER AS run FROM findings
)
SELECT subscription_id, min(day) AS first_day, max(day) AS last_day, finding, count(*)::INTEGER AS days,
       (sign(annual_price_usd) * ((abs(annual_price_usd * 200)::HUGEINT * count(*) + 365) // 730) * 0.01)::DECIMAL(28, 2)
           AS amount_usd
FROM runs
GROUP BY subscription_id, annual_price_usd, finding, run
