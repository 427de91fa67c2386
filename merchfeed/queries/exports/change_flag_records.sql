SELECT magtemplates_id, row_id, 'NEW_ADD_DELETE__c' AS sf_fieldname, new_add_delete AS fieldvalue,
       988 AS sort_order, create_date, modified_date
FROM ${classify_choices}
