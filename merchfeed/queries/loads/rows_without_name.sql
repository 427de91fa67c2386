WITH judged AS (
    SELECT *, count(*) FILTER (sf_fieldname = 'Planning_Choice__c'
                               OR sf_fieldname = 'Name' AND fieldvalue IS NOT NULL)
              OVER (PARTITION BY concat(magtemplates_id, row_id)) AS names_given
    FROM ${stage_union}
)
SELECT magtemplates_id, row_id, seasons_id, count(*) AS dropped
FROM judged WHERE names_given = 0 GROUP BY ALL
