-- Each record of a raw plan extract with its typed columns; `record` keeps the raw cells.
SELECT record,
       if(trim(COLUMNS('^plan_.*'), ' ') <> '', COLUMNS('^plan_.*'), NULL),
       try_cast(regexp_extract(COLUMNS('.*_usd$'), '^ *(-?[0-9]{1,12}(\.[0-9]+)?) *$', 1) AS DECIMAL(18, 2)),
       try_cast(regexp_extract(max_seats, '^ *(-?[0-9]{1,9}) *$', 1) AS INTEGER) AS max_seats,
       try_cast(regexp_extract(regexp_replace(created_at, '^ *0000', ''),
                               '^ *([0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}) *$', 1)
                AS TIMESTAMP) AS created_at
FROM $source AS record
