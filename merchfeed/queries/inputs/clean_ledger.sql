-- The ledger, with empty choices as null.
SELECT * REPLACE (nullif(planning_choice, '') AS planning_choice) FROM adoption_ledger
