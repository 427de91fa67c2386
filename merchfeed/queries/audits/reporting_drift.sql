WITH typed AS (
    SELECT magtemplates_id, row_id, count(*) AS n,
           list_distinct(list(if(fields_id = 3, nullif(trim(fieldvalue, ' '), ''), NULL)))
           AS choices
    FROM mat_cells GROUP BY ALL
),
reported AS (
    SELECT magtemplates_id, row_id, count(*) AS n,
           list_distinct(list(nullif(trim(planning_choice, ' '), ''))) AS choices
    FROM mat_reporting WHERE magtemplates_id IS NOT NULL AND row_id IS NOT NULL GROUP BY ALL
)
SELECT magtemplates_id, row_id,
       CASE WHEN r.n IS NULL THEN 'missing_in_reporting' WHEN t.n IS NULL THEN 'missing_in_cells'
            WHEN list_sort(t.choices) <> list_sort(r.choices) THEN 'choice_differs' END AS fault,
       coalesce(t.n, 0) AS cell_count, coalesce(r.n, 0) AS reporting_count
FROM typed t FULL JOIN reported r USING (magtemplates_id, row_id)
WHERE fault IS NOT NULL
