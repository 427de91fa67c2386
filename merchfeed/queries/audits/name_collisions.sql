SELECT fieldvalue AS name, count(DISTINCT (magtemplates_id, row_id)) AS row_count,
       count(DISTINCT magtemplates_id) AS workbook_count, max(modified_date) AS last_modified
FROM ${stage_unique_name} GROUP BY ALL HAVING row_count > 1
