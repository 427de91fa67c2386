WITH winners AS (
    SELECT DISTINCT ON (magtemplates_id, row_id, sf_fieldname) *
    FROM ${adoption_staging_run} WHERE sf_fieldname IS NOT NULL
    ORDER BY modified_date DESC NULLS LAST, fieldvalue DESC NULLS LAST, sort_order DESC NULLS LAST
)
SELECT magtemplates_id, row_id, max(fieldvalue) FILTER (sf_fieldname = 'Name') AS name,
       max(fieldvalue) FILTER (sf_fieldname = 'NEW_ADD_DELETE__c') AS new_add_delete,
       list(sf_fieldname ORDER BY sort_order NULLS LAST, sf_fieldname) AS field_names,
       list(fieldvalue ORDER BY sort_order NULLS LAST, sf_fieldname) AS field_values
FROM winners GROUP BY magtemplates_id, row_id
