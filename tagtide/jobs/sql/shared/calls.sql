-- Each write call once, with its first fault.
SELECT DISTINCT ON (call_id) *,
    CASE
        WHEN metric IS NULL THEN 'no_metric'
        WHEN vals IS NULL THEN 'no_values'
        WHEN timestamps IS NULL THEN 'no_timestamps'
        WHEN len(timestamps) NOT IN (0, len(vals)) THEN 'length_mismatch'
        WHEN len([t FOR t IN timestamps IF t IS NULL OR abs(t) >= 1e13]) > 0 THEN 'bad_timestamp'
        WHEN len([v FOR v IN vals IF v IS NULL OR NOT regexp_full_match(
            lower(trim(v)), '[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)')]) > 0
            THEN 'bad_value'
    END AS reason
FROM put_calls
