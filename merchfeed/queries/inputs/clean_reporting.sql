-- The reporting view, with empty text as null.
SELECT magtemplates_id, row_id, nullif(COLUMNS(* EXCLUDE (magtemplates_id, row_id)), '')
FROM mat_reporting
