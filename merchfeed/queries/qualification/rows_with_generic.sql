SELECT magtemplates_id, row_id, mode, fieldvalue AS generic_number
FROM ${tracked_cells}
WHERE fields_id = 6 AND fieldvalue IS NOT NULL AND mode IN ('delta', 'initial')
