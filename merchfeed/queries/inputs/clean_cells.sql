-- Workbook cells, with empty text as null.
SELECT * REPLACE (nullif(fieldvalue, '') AS fieldvalue) FROM mat_cells
