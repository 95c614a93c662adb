-- The usable points of the day up to the reporting time.
SELECT * FROM usable WHERE ts BETWEEN '2024-03-09 12:00:00' AND '2024-03-10 12:00:00'
