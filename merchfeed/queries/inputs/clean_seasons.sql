-- Seasons with their mode.
SELECT id AS seasons_id, nullif(COLUMNS(* EXCLUDE (id)), ''),
       CASE WHEN track_delta IS DISTINCT FROM 'Y' THEN 'untracked'
            WHEN seasons.initial_data_loaded = 'N' THEN 'initial'
            WHEN seasons.initial_data_loaded = 'Y' THEN 'delta'
            ELSE 'tracked' END AS mode
FROM seasons
