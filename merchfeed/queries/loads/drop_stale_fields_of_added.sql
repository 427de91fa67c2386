WITH base AS ${stage_union},
choices AS (SELECT * FROM base WHERE sf_fieldname = 'Planning_Choice__c')
SELECT magtemplates_id, row_id, count(*) AS dropped
FROM (FROM base UNION ALL ${fiber_records} UNION ALL ${description_records})
WHERE sf_fieldname NOT IN ('Planning_Choice__c', 'Name')
  AND concat(magtemplates_id, row_id) IN ${added_tags}
GROUP BY ALL
