WITH typed AS (
    SELECT magtemplates_id, fieldvalue AS planning_choice, min(modified_date) AS first_modified
    FROM ${tracked_cells}
    WHERE mode = 'delta' AND fields_id = 3 AND fieldvalue IS NOT NULL
      AND modified_date > ${adoption_watermark}
    GROUP BY ALL
)
SELECT magtemplates_id, planning_choice,
       if(magtemplates_id IN (SELECT magtemplates_id FROM adoption_ledger), 'A', 'N')
       AS new_add_delete, first_modified
FROM typed ANTI JOIN adoption_ledger USING (magtemplates_id, planning_choice)
