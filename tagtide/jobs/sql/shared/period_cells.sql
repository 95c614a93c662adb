-- One row per numeric cell of the period tables.
WITH files AS (
    SELECT dataset, regexp_split_to_array(content, '\r?\n') AS lines FROM period_files
), records AS (
    SELECT dataset, string_split(lines[1], ',') AS header,
        string_split(unnest(lines[2:]), ',') AS cells
    FROM files
), cells AS (
    SELECT dataset AS metric, cells[1] AS label, trim(unnest(header[2:])) AS name,
        try_cast(unnest(cells[2:]) AS DOUBLE) AS value
    FROM records WHERE regexp_full_match(cells[1], '\d{4}(M(0[1-9]|1[0-2])|Q[1-4])')
)
SELECT metric, name, value, label[5] = 'M' AS is_month,
    if(is_month, label[6:]::INT, label[6:]::INT * 3 - 2) AS month,
    make_timestamp(label[:4]::INT, month, 1, 0, 0, 0) AS ts
FROM cells WHERE name IS NOT NULL AND isfinite(value)
