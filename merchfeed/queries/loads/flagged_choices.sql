-- The choice records of the enclosing `base`, with their change flag and its reason.
WITH entries AS ${clean_ledger},
tested AS (
    SELECT *,
           EXISTS (FROM ${clean_seasons} s WHERE s.mode = 'initial'
                   AND s.year = b.season_year AND s.name = b.season_name) AS is_initial,
           EXISTS (FROM entries e WHERE e.magtemplates_id = b.magtemplates_id) AS has_workbook,
           EXISTS (FROM entries e WHERE e.magtemplates_id = b.magtemplates_id
                   AND e.planning_choice = b.fieldvalue) AS has_choice
    FROM base b WHERE sf_fieldname = 'Planning_Choice__c'
),
explained AS (
    SELECT * EXCLUDE (is_initial, has_workbook, has_choice),
           CASE WHEN is_initial THEN 'initial_season'
                WHEN NOT has_workbook THEN 'new_workbook'
                WHEN bool_and(has_choice) OVER (PARTITION BY magtemplates_id, row_id) THEN 'known'
                ELSE 'new_choice' END AS reason
    FROM tested
)
SELECT *, CASE reason WHEN 'known' THEN NULL WHEN 'new_choice' THEN 'A' ELSE 'N' END
          AS new_add_delete
FROM explained
