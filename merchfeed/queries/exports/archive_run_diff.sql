WITH sent AS (
    SELECT load, magtemplates_id, row_id, sf_fieldname, count(*) AS records,
           list_sort(list(DISTINCT coalesce(fieldvalue, ''))) AS texts
    FROM (SELECT 1 AS load, * FROM ${adoption_staging_run}
          UNION ALL SELECT 2, * FROM ${adoption_second_run})
    WHERE sf_fieldname IS NOT NULL
    GROUP BY ALL
)
SELECT magtemplates_id, row_id, sf_fieldname, coalesce(a.records, 0) AS first_records,
       coalesce(b.records, 0) AS second_records,
       CASE WHEN b.load IS NULL THEN 'first_only' WHEN a.load IS NULL THEN 'second_only'
            WHEN a.texts = b.texts THEN 'same' ELSE 'changed' END AS difference
FROM (FROM sent WHERE load = 1) a
FULL JOIN (FROM sent WHERE load = 2) b USING (magtemplates_id, row_id, sf_fieldname)
