SELECT c.*,
       CASE WHEN w.id IS NULL THEN 'unknown_workbook'
            WHEN s.id IS NULL THEN 'unknown_season'
            WHEN create_date IS NULL OR modified_date IS NULL THEN 'missing_date'
            WHEN modified_date < create_date THEN 'modified_before_created'
            WHEN modified_date > TIMESTAMP '2024-07-01 00:00:00' THEN 'future_date'
            WHEN fields_id IN (1, 2, 3, 6) AND (fieldvalue LIKE ' %' OR fieldvalue LIKE '% ')
            THEN 'padded_key' END AS reason
FROM ${clean_cells} c
LEFT JOIN workbooks w ON w.id = c.magtemplates_id
LEFT JOIN seasons s ON s.id = w.seasons_id
WHERE reason IS NOT NULL
