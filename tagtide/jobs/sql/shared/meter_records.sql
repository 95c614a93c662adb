-- One typed row per record of the meter uploads.
WITH lines AS (
    SELECT unnest(regexp_split_to_array(content, '\r?\n')[2:]) AS line FROM meter_files
), records AS (
    SELECT [nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM lines WHERE trim(line) <> ''
)
SELECT try_strptime(cells[1], '%Y-%m-%d %H:%M:%S') AS taken_at, cells[2] AS site, cells[3] AS meter,
    try_cast(cells[4] AS DOUBLE) AS kwh,
    if(regexp_full_match(cells[5], '\s*[+-]?[0-9]+\s*'), try_cast(cells[5] AS INT), NULL) AS volts,
    cells[6] AS comment
FROM records
