-- The cells of workbooks in tracked seasons, with their workbook's columns.
SELECT * FROM ${clean_cells} c JOIN ${clean_workbooks} w USING (magtemplates_id)
WHERE mode <> 'untracked'
