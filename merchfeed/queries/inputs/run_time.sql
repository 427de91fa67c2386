-- The time of the run.
SELECT TIMESTAMP '2024-07-01 00:00:00'
