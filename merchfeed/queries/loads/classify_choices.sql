WITH base AS ${stage_union}
SELECT magtemplates_id, row_id, fieldvalue, create_date, modified_date, new_add_delete, reason
FROM ${flagged_choices}
