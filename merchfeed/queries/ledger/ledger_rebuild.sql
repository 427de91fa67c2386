WITH used AS (
    SELECT * FROM ${tracked_cells} WHERE fieldvalue IS NOT NULL AND modified_date IS NOT NULL
),
ready AS (
    SELECT magtemplates_id, choice.fieldvalue AS planning_choice,
           min(greatest(choice.modified_date, generic.modified_date, stamp.modified_date))
           AS ready_at
    FROM used choice
    JOIN used generic USING (magtemplates_id, row_id)
    JOIN used stamp USING (magtemplates_id, row_id)
    WHERE choice.fields_id = 3 AND generic.fields_id = 6 AND stamp.fields_id IN (184, 185, 186)
    GROUP BY ALL
)
SELECT *, (SELECT min(runtime) FROM run_log WHERE job = 'adoption' AND runtime >= ready_at)
          AS date_created
FROM ready
