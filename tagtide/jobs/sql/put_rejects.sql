-- uses: calls
SELECT call_id, metric, len(vals)::INT AS n_values, reason FROM calls WHERE reason IS NOT NULL
