WITH pairs AS (
    SELECT magtemplates_id, planning_choice, count(*) FILTER (is_entry) AS ledger_entries,
           count(*) FILTER (NOT is_entry) AS choice_cells,
           CASE WHEN bool_and(is_entry) THEN 'ledger_only' WHEN bool_or(is_entry) THEN 'both'
                ELSE 'cells_only' END AS state
    FROM (SELECT magtemplates_id, planning_choice, true AS is_entry FROM ${clean_ledger}
          UNION ALL
          SELECT magtemplates_id, fieldvalue, false FROM ${tracked_choices}
          WHERE fieldvalue IS NOT NULL)
    GROUP BY magtemplates_id, planning_choice
),
gone AS (SELECT * FROM pairs WHERE state = 'ledger_only')
SELECT *, state = 'both'
          AND EXISTS (FROM gone WHERE gone.planning_choice = p.planning_choice)
          AND EXISTS (FROM gone WHERE gone.magtemplates_id = p.magtemplates_id) AS overpruned
FROM pairs p WHERE planning_choice IS NOT NULL
