-- The enclosing `entries` after pruning by the established rule.
WITH gone AS ${gone_entries}
SELECT * FROM entries e
WHERE NOT EXISTS (FROM gone WHERE gone.magtemplates_id = e.magtemplates_id)
   OR NOT EXISTS (FROM gone WHERE gone.planning_choice = e.planning_choice)
