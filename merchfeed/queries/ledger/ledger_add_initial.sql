SELECT magtemplates_id, fieldvalue AS planning_choice, ${run_time} AS date_created
FROM ${stage_union} r
JOIN ${clean_seasons} s ON s.mode = 'initial' AND s.year = r.season_year AND s.name = r.season_name
WHERE sf_fieldname = 'Planning_Choice__c'
