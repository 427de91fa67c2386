SELECT DISTINCT ON (magtemplates_id, row_id, fields_id) *,
       count(*) OVER (PARTITION BY magtemplates_id, row_id, fields_id) AS versions
FROM ${clean_cells}
ORDER BY modified_date DESC NULLS LAST, fieldvalue DESC NULLS LAST, create_date DESC NULLS LAST
