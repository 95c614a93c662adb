-- uses: calls, call_writes, call_points
SELECT * FROM call_points
