-- All paying customers ranked by MRR, with cumulative shares.
WITH customers AS (
    SELECT customer_id, sum(mrr_amount) AS mrr
    FROM ${live_at_report_date}
    WHERE customer_id IS NOT NULL AND mrr_amount > 0
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER ranking AS place, sum(mrr) OVER ranking AS reached, sum(mrr) OVER () AS everything
    FROM customers
    WINDOW ranking AS (ORDER BY mrr DESC, customer_id)
)
SELECT customer_id, place, mrr::DECIMAL(28, 2) AS mrr_usd, reached::DECIMAL(28, 2) AS cumulative_mrr_usd,
       reached::DOUBLE / everything::DOUBLE AS cumulative_share,
       CASE WHEN reached - mrr < 0.80 * everything THEN 'A' WHEN reached - mrr < 0.95 * everything THEN 'B' ELSE 'C' END AS band
FROM ranked
