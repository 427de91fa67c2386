-- Every cell of a known workbook as a record, once for each export name of its field.
SELECT mag_id, mag_name, magtemplates_id, templates_name AS magtemplates_name, row_id, brand_id,
       brand_name, seasons_id, season_year, season_name, season_shortname, sf_fieldname,
       fieldvalue, sort_order, magtemplates_id AS segment_count, create_date, modified_date,
       'N' AS status, style_level
FROM ${clean_cells} c
JOIN ${clean_workbooks} w USING (magtemplates_id)
JOIN ${clean_fields} f USING (fields_id)
