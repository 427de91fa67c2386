WITH stored_ledger AS ${ledger_after_run},
stored_seasons AS (
    SELECT * REPLACE (if(track_delta = 'Y' AND name = 'FALL', 'N', initial_data_loaded)
                      AS initial_data_loaded)
    FROM ${seasons_after_run}
)
SELECT * FROM (
    WITH adoption_ledger AS (FROM stored_ledger),
    seasons AS (FROM stored_seasons),
    run_log AS (SELECT 1 AS id, 'adoption' AS job, ${earlier_run_time} AS runtime)
    SELECT * FROM ${adoption_staging_run}
)
