WITH selected AS ${changed_articles},
variants AS (SELECT *, count(*) AS copies FROM ${export_rows} GROUP BY ALL)
SELECT matnr, selections, sum(copies)::BIGINT AS export_rows, count(*) AS distinct_rows
FROM variants JOIN (SELECT matnr, count(*) AS selections FROM selected GROUP BY ALL) USING (matnr)
GROUP BY ALL
HAVING export_rows > 1
