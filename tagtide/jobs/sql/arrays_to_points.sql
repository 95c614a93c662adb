-- uses: calls, call_writes
SELECT * FROM call_writes
