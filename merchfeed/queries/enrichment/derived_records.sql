WITH choices AS ${tracked_choices}
SELECT magtemplates_id, row_id, sf_fieldname, fieldvalue, sort_order, create_date, modified_date
FROM ${context_records}
