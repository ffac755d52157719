-- Each customer's subscriptions merged into unbroken spells.
WITH covers AS (
    SELECT customer_id, start_date, coalesce(cancelled_date, 'infinity') AS end_date
    FROM ${subscription_book}
    WHERE customer_id IS NOT NULL AND end_date > start_date
),
marked AS (
    SELECT *, coalesce(start_date > max(end_date) OVER (
        PARTITION BY customer_id ORDER BY start_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM covers
),
numbered AS (SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY customer_id ORDER BY start_date))::INTEGER AS spell_no FROM marked),
spells AS (
    SELECT customer_id, spell_no, min(start_date) AS spell_start, nullif(max(end_date), 'infinity') AS spell_end,
           count(*) AS subscriptions
    FROM numbered
    GROUP BY ALL
)
SELECT *, (spell_start - lag(spell_end) OVER (PARTITION BY customer_id ORDER BY spell_no))::INTEGER AS gap_days FROM spells
