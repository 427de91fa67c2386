-- The time of the first of two runs.
SELECT TIMESTAMP '2024-06-16 00:00:00'
