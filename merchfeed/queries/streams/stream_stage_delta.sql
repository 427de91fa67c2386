SELECT DISTINCT magtemplates_id, row_id, sf_fieldname, fieldvalue, sort_order, create_date,
                modified_date
FROM ${stage_delta}
