-- Article characteristics, with empty text as null.
SELECT nullif(COLUMNS(* EXCLUDE (last_update_ts)), ''), last_update_ts FROM article_chars
