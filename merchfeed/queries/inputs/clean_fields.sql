-- The field map, with empty names as null.
SELECT * REPLACE (nullif(sf_fieldname, '') AS sf_fieldname) FROM field_map
