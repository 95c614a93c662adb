-- uses: writes, usable, steps
SELECT metric, series_key, prev_ts AS gap_start, ts AS gap_end, step_s AS gap_s
FROM steps WHERE step_s > 7200
