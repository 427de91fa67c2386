SELECT magtemplates_id, count(record) AS staged, count(record) AS archived,
       count(entry) AS ledger_entries
FROM (SELECT magtemplates_id, 1 AS record, NULL AS entry FROM ${adoption_staging_run}
      UNION ALL SELECT magtemplates_id, NULL, 1 FROM ${ledger_after_run})
GROUP BY ALL
