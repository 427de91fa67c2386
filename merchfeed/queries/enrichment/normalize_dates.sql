WITH typed_records AS (SELECT * FROM ${clean_cells} c JOIN ${clean_fields} f USING (fields_id))
SELECT magtemplates_id, row_id, sf_fieldname, raw_value, fieldvalue, outcome FROM ${rewritten_dates}
