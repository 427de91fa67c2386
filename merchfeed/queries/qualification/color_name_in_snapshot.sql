SELECT DISTINCT magtemplates_id, row_id
FROM ${clean_reporting} r JOIN ${clean_seasons} s ON s.shortname = r.season_shortname
WHERE s.mode = 'initial' AND color_marketing_name IS NOT NULL
  AND magtemplates_id IS NOT NULL AND row_id IS NOT NULL
