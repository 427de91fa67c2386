WITH considered AS (
    SELECT magtemplates_id, planning_choice, min(date_created) AS entered
    FROM (${clean_ledger}
          UNION ALL
          SELECT magtemplates_id, fieldvalue, NULL FROM ${stage_union}
          WHERE sf_fieldname = 'Planning_Choice__c')
    WHERE planning_choice IS NOT NULL
    GROUP BY ALL
),
live AS (SELECT DISTINCT magtemplates_id, fieldvalue AS planning_choice, true AS is_live
         FROM ${tracked_choices})
SELECT magtemplates_id, planning_choice, coalesce(entered, ${run_time}) AS date_created,
       CASE WHEN entered IS NULL THEN 'inserted' WHEN is_live THEN 'kept'
            ELSE 'deleted' END AS action
FROM considered LEFT JOIN live USING (magtemplates_id, planning_choice)
WHERE is_live OR entered IS NOT NULL
