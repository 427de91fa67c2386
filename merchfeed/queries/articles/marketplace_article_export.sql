WITH selected AS ${changed_articles}
SELECT * EXCLUDE (matnr) FROM ${export_rows}
