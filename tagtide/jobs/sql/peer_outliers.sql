-- uses: writes, usable
WITH peaks AS (
    SELECT metric, series_key, tags['role'] AS peers, date_trunc('hour', ts) AS ts,
        max(value) AS value
    FROM usable WHERE tags['role'] IS NOT NULL GROUP BY 1, 2, 3, 4
), centred AS (
    SELECT *, count(*) OVER alike AS n_peers, median(value) OVER alike AS peer_median
    FROM peaks WINDOW alike AS (PARTITION BY metric, peers, ts)
), spread AS (
    SELECT *, median(abs(value - peer_median)) OVER (PARTITION BY metric, peers, ts) AS deviation
    FROM centred
)
SELECT metric, series_key, ts, value, n_peers, peer_median,
    if(n_peers >= 4, (value - peer_median) / nullif(deviation, 0), NULL) AS score
FROM spread
