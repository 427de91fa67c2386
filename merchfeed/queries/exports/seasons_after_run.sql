-- The seasons as a run leaves them.
SELECT * REPLACE (if(track_delta = 'Y' AND initial_data_loaded = 'N', 'Y', initial_data_loaded)
                  AS initial_data_loaded)
FROM seasons
