-- Workbooks with the mode of their season.
SELECT w.*, coalesce(s.mode, 'untracked') AS mode
FROM (SELECT id AS magtemplates_id, mag_id, brand_id, seasons_id,
             nullif(COLUMNS(* EXCLUDE (id, mag_id, brand_id, seasons_id)), '')
      FROM workbooks) w
LEFT JOIN ${clean_seasons} s USING (seasons_id)
