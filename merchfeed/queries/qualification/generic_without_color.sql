SELECT magtemplates_id, row_id, generic_number
FROM ${rows_with_generic} g
ANTI JOIN (SELECT * FROM ${stylecolor_matches} WHERE matches > 0) m USING (magtemplates_id, row_id)
WHERE mode = 'initial'
