WITH loaded AS (${stage_initial} UNION ALL ${stage_generics}),
states AS ${clean_seasons},
entered AS (
    SELECT r.seasons_id FROM loaded r
    JOIN states s ON s.mode = 'initial' AND s.year = r.season_year AND s.name = r.season_name
    WHERE sf_fieldname = 'Planning_Choice__c'
)
SELECT seasons_id, mode,
       (SELECT count(*) FROM loaded WHERE loaded.seasons_id = s.seasons_id) AS staged,
       (SELECT count(*) FROM entered WHERE entered.seasons_id = s.seasons_id) AS ledger_added,
       if(mode = 'initial', 'Y', initial_data_loaded) AS initial_data_loaded
FROM states s
