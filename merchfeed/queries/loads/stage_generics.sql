SELECT r.* EXCLUDE (style_level)
FROM ${cell_records} r JOIN ${generic_without_color} g USING (magtemplates_id, row_id)
WHERE style_level = 'Y'
