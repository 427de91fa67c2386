-- The tags of rows that add a choice to their workbook.
SELECT concat(magtemplates_id, row_id) FROM ${classify_choices}
WHERE new_add_delete = 'A' AND fieldvalue IS NOT NULL
