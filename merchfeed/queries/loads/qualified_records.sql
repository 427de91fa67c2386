-- The records of qualified rows, once for each time that the row qualifies.
SELECT r.* EXCLUDE (style_level), q.mode
FROM ${cell_records} r
JOIN (SELECT *, unnest(range(copies)) FROM ${qualified_rows}) q USING (magtemplates_id, row_id)
