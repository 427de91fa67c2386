WITH english_codes AS (SELECT * FROM code_lists WHERE src <> 'cawnt' OR spras = 'E'),
selected AS (SELECT DISTINCT matnr FROM ${changed_articles})
SELECT * EXCLUDE (matnr)
FROM (WITH code_lists AS (FROM english_codes) SELECT DISTINCT * FROM ${export_rows})
