WITH reached AS (
    SELECT magtemplates_id, row_id, min(modified_date) FILTER (fields_id = 1) AS style_at,
           min(modified_date) FILTER (fields_id = 2) AS color_at,
           min(modified_date) FILTER (fields_id = 6) AS generic_at,
           min(modified_date) FILTER (fields_id IN (184, 185, 186)) AS stamp_at
    FROM mat_cells
    WHERE fields_id IN (1, 2, 6, 184, 185, 186) AND fieldvalue <> '' AND modified_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, if(list_count([style_at, color_at, generic_at, stamp_at]) = 4,
             greatest(style_at, color_at, generic_at, stamp_at), NULL) AS ready_at
FROM reached
