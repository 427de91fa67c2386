-- Master records, with empty text as null.
SELECT nullif(COLUMNS(* EXCLUDE (kbetr, upddat)), ''), kbetr, upddat FROM master_records
