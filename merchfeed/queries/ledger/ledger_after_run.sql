WITH entries AS (${clean_ledger} UNION ALL ${ledger_add_initial})
SELECT * FROM ${pruned_entries}
