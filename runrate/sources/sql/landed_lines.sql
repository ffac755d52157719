-- Every line of every landed file with its unquoted cells, which are null if the line is badly quoted.
WITH files AS (
    SELECT file_id,
           string_split(replace(if(starts_with(csv_text, chr(65279)), csv_text[2:], csv_text),
                                chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM billing_export_files
),
lines AS (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no FROM files),
pieces AS (SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS written FROM lines)
SELECT file_id, line_no, line,
       if(array_to_string(written, ',') = line,
          [if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell) FOR cell IN written],
          NULL) AS cells
FROM pieces
