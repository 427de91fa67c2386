-- Code lists, with empty text as null.
SELECT nullif(COLUMNS(* EXCLUDE (id)), ''), id FROM code_lists
