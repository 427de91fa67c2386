WITH typed AS (
    SELECT DISTINCT magtemplates_id, row_id, fieldvalue AS planning_choice
    FROM ${clean_cells} c
    SEMI JOIN (FROM ${qualified_rows} WHERE mode = 'delta') q USING (magtemplates_id, row_id)
    WHERE fields_id = 3 AND fieldvalue IS NOT NULL
),
known AS (
    SELECT magtemplates_id, planning_choice FROM adoption_ledger
    UNION ALL
    SELECT magtemplates_id, fieldvalue FROM ${stage_union} WHERE sf_fieldname = 'Planning_Choice__c'
),
edits AS (
    SELECT magtemplates_id, row_id, max(modified_date) AS last_modified
    FROM mat_cells SEMI JOIN field_map USING (fields_id) GROUP BY ALL
)
SELECT magtemplates_id, row_id, planning_choice, seasons_id, last_modified
FROM typed
ANTI JOIN known USING (magtemplates_id, planning_choice)
JOIN ${clean_workbooks} w USING (magtemplates_id)
LEFT JOIN edits USING (magtemplates_id, row_id)
