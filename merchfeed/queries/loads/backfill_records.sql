-- Choice records for the rows of the enclosing `delta` that lack one.
SELECT DISTINCT d.* REPLACE (
    'Planning_Choice__c' AS sf_fieldname, 137 AS sort_order, c.fieldvalue AS fieldvalue)
FROM ${lacking_choice} d JOIN ${clean_cells} c USING (magtemplates_id, row_id)
WHERE c.fields_id = 3 AND c.fieldvalue IS NOT NULL
