-- uses: writes, usable
WITH bounds AS (
    SELECT query_id, metric, aggr, tags AS wanted, coalesce(rate, false) AS rate, [
        CASE
            WHEN bound = 'now' THEN 1710072000
            WHEN regexp_full_match(bound, '\d+') THEN try_cast(bound AS BIGINT)
            WHEN regexp_full_match(bound, '\d+[smhdw]-ago') THEN 1710072000
                - try_cast(bound[:-6] AS BIGINT)
                * (MAP {'s': 1, 'm': 60, 'h': 3600, 'd': 86400, 'w': 604800})[bound[-5]]
        END FOR bound IN [coalesce(range_start, '1h-ago'), coalesce(range_end, 'now')]] AS ends
    FROM saved_queries WHERE tags IS NOT NULL AND aggr IN ('sum', 'min', 'max', 'avg', 'count')
), selected AS (
    SELECT query_id, aggr, ts,
        to_json(map_from_entries([(k, tags[k]) FOR k IN list_sort(map_keys(wanted))]))
            AS grouped_by,
        if(rate, (value - lag(value) OVER series) / epoch(ts - lag(ts) OVER series), value) AS v
    FROM bounds JOIN usable USING (metric)
    WHERE epoch_ms(ts) BETWEEN ends[1] * 1000 AND ends[2] * 1000
        AND cardinality(wanted) = len(
            [k FOR k IN map_keys(wanted) IF list_contains(string_split(wanted[k], '|'), tags[k])])
    WINDOW series AS (PARTITION BY query_id, series_key ORDER BY ts)
)
SELECT query_id, grouped_by::VARCHAR AS series_key, ts,
    CASE aggr
        WHEN 'sum' THEN sum(v) WHEN 'min' THEN min(v) WHEN 'max' THEN max(v)
        WHEN 'avg' THEN avg(v) ELSE count(v)
    END AS value
FROM selected WHERE v IS NOT NULL
GROUP BY query_id, aggr, grouped_by, ts
