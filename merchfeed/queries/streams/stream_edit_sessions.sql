WITH paused AS (
    SELECT *, modified_date - lag(modified_date) OVER in_order > INTERVAL 30 MINUTE AS opens
    FROM mat_cells WHERE modified_date IS NOT NULL
    WINDOW in_order AS (PARTITION BY magtemplates_id ORDER BY modified_date)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY magtemplates_id ORDER BY modified_date)
              AS session
    FROM paused
)
SELECT magtemplates_id, min(modified_date) AS first_edit, max(modified_date) AS last_edit,
       count(*) AS edits, count(*) FILTER (fields_id = 3) AS choice_edits
FROM numbered GROUP BY magtemplates_id, session
