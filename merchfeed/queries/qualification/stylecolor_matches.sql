WITH typed AS (SELECT * FROM ${tracked_cells} WHERE fieldvalue IS NOT NULL)
SELECT magtemplates_id, row_id, s.fieldvalue AS zz_plmid, c.fieldvalue AS zz_choiceid,
       s.season_year AS flex_year, s.season_name AS flex_season,
       (SELECT count(*) FROM stylecolors m
        WHERE m.zz_plmid = s.fieldvalue AND m.zz_choiceid = c.fieldvalue
          AND m.flex_year = s.season_year AND m.flex_season = s.season_name) AS matches
FROM typed s JOIN typed c USING (magtemplates_id, row_id)
WHERE s.fields_id = 1 AND c.fields_id = 2
