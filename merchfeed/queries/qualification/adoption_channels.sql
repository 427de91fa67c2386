SELECT magtemplates_id, row_id, bool_or(fields_id = 184) AS stores,
       bool_or(fields_id = 185) AS digital, bool_or(fields_id = 186) AS international,
       max(modified_date) AS last_stamped
FROM ${tracked_cells}
WHERE fields_id IN (184, 185, 186) AND fieldvalue IS NOT NULL
GROUP BY ALL
