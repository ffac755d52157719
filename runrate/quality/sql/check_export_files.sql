-- The verdict on each landed file.
WITH expected AS (SELECT list(column_name) AS names FROM (DESCRIBE raw_billing_subscriptions)),
headers AS (
    SELECT file_id, if(line <> '' AND cells IS NOT NULL, cells, []) AS found, (SELECT names FROM expected) AS wanted
    FROM ${landed_lines}
    WHERE line_no = 1
),
drift AS (
    SELECT file_id,
           list_sort([name FOR name IN wanted IF NOT list_contains(found, name)]) AS lacking,
           list_sort(list_distinct([name FOR name IN found IF NOT list_contains(wanted, name)])) AS extra
    FROM headers
),
lines AS (SELECT file_id, count(*) AS n, count(reject_reason) AS rejected FROM ${ingest_billing_csv} GROUP BY ALL)
SELECT file_id,
       CASE WHEN n IS NULL THEN 'empty' WHEN len(lacking) + len(extra) > 0 THEN 'schema_drift'
            WHEN rejected > 0 THEN 'bad_lines' ELSE 'ok' END AS verdict,
       coalesce(n - rejected, 0) AS accepted_lines,
       coalesce(rejected, 0) AS rejected_lines,
       coalesce(array_to_string(lacking, ','), '') AS missing_columns,
       coalesce(array_to_string(extra, ','), '') AS unknown_columns,
       min(file_id) OVER (PARTITION BY csv_text ORDER BY file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS copy_of
FROM billing_export_files
JOIN drift USING (file_id)
LEFT JOIN lines USING (file_id)
