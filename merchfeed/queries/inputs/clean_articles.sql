-- Articles, with empty text as null.
SELECT nullif(COLUMNS(* EXCLUDE (brgew, ntgew, last_update_ts)), ''), brgew, ntgew, last_update_ts
FROM articles
