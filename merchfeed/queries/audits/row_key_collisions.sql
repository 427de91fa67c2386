WITH tagged AS (
    SELECT DISTINCT magtemplates_id, row_id, concat(magtemplates_id, row_id) AS tag FROM mat_cells
)
SELECT tagged.*, sharers
FROM tagged JOIN (SELECT tag, count(*) AS sharers FROM tagged GROUP BY tag) USING (tag)
WHERE sharers > 1
