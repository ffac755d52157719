-- Each record of a raw customer extract with its typed columns; `record` keeps the raw cells.
SELECT record,
       if(trim(COLUMNS(* EXCLUDE created_at), ' ') <> '', COLUMNS(* EXCLUDE created_at), NULL),
       try_cast(regexp_extract(regexp_replace(created_at, '^ *0000', ''),
                               '^ *([0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}) *$', 1)
                AS TIMESTAMP) AS created_at
FROM $source AS record
