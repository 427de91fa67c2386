-- Every tracked workbook row with each adoption condition on its own.
SELECT magtemplates_id, row_id, seasons_id, brand_id,
       count(fieldvalue) FILTER (fields_id = 6) > 0 AS has_generic,
       count(fieldvalue) FILTER (fields_id IN (184, 185, 186)) > 0 AS has_stamp,
       count(fieldvalue) FILTER (fields_id = 3) > 0 AS has_choice,
       count(approved) > 0 AS has_color
FROM ${tracked_cells} c
LEFT JOIN (SELECT DISTINCT magtemplates_id, row_id, true AS approved
           FROM ${stylecolor_matches} WHERE matches > 0) m USING (magtemplates_id, row_id)
GROUP BY ALL
