WITH windows AS (
    SELECT runtime AS window_start, lead(runtime) OVER (ORDER BY runtime) AS window_end
    FROM (SELECT DISTINCT runtime FROM run_log WHERE job = 'adoption')
)
SELECT window_start, window_end, count(row_id) AS cell_count,
       count(DISTINCT (magtemplates_id, row_id)) FILTER (row_id IS NOT NULL) AS row_count,
       count(DISTINCT magtemplates_id) AS workbook_count
FROM windows
LEFT JOIN mat_cells
    ON modified_date > window_start AND modified_date <= coalesce(window_end, 'infinity')
GROUP BY ALL
