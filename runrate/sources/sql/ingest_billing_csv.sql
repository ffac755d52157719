-- Each record line of the landed files, accepted with its billing cells or rejected with a reason.
WITH lines AS ${landed_lines},
records AS (
    SELECT file_id, line.line_no,
           CASE WHEN line.cells IS NULL OR header.cells IS NULL THEN 'bad_quote'
                WHEN len(line.cells) > len(header.cells) THEN 'too_many_cells' END AS reject_reason,
           list_reverse(header.cells) AS names,
           if(reject_reason IS NULL, list_reverse(list_resize(line.cells, len(header.cells))), NULL) AS cell
    FROM lines AS line
    JOIN lines AS header USING (file_id)
    WHERE header.line_no = 1 AND line.line_no > 1 AND line.line <> ''
)
SELECT file_id, line_no, reject_reason,
       cell[list_position(names, 'id')] AS id,
       cell[list_position(names, 'customer_id')] AS customer_id,
       cell[list_position(names, 'plan_id')] AS plan_id,
       cell[list_position(names, 'status')] AS status,
       cell[list_position(names, 'billing_cycle')] AS billing_cycle,
       cell[list_position(names, 'monthly_price_usd')] AS monthly_price_usd,
       cell[list_position(names, 'annual_price_usd')] AS annual_price_usd,
       cell[list_position(names, 'start_date')] AS start_date,
       cell[list_position(names, 'cancelled_date')] AS cancelled_date,
       cell[list_position(names, 'trial_start_date')] AS trial_start_date,
       cell[list_position(names, 'trial_end_date')] AS trial_end_date,
       cell[list_position(names, 'created_at')] AS created_at,
       cell[list_position(names, 'updated_at')] AS updated_at
FROM records
