-- The time that a watermark is wound back to.
SELECT TIMESTAMP '2024-05-01 00:00:00'
