WITH named AS (
    SELECT r.* FROM ${clean_reporting} r JOIN ${clean_seasons} s ON s.shortname = r.season_shortname
    WHERE s.mode <> 'untracked' AND color_marketing_name IS NOT NULL
)
SELECT magtemplates_id, row_id, seasons_id, if(has_color, 'master', 'reporting') AS passes
FROM ${row_conditions} c
WHERE has_generic AND has_stamp AND has_color <> EXISTS (
    FROM named WHERE named.magtemplates_id = c.magtemplates_id AND named.row_id = c.row_id)
