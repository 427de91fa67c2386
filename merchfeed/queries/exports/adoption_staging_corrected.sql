WITH delta AS (
    SELECT *, [magtemplates_id, row_id] AS tag FROM ${stage_delta}
    WHERE modified_date <= ${run_time}
),
base AS (
    SELECT * EXCLUDE (tag) FROM delta
    UNION ALL ${backfill_records} UNION ALL ${stage_initial} UNION ALL ${stage_generics}
),
choices AS (SELECT * FROM base WHERE sf_fieldname = 'Planning_Choice__c'),
flagged AS (SELECT * EXCLUDE (reason) FROM ${flagged_choices}),
added AS (SELECT * FROM flagged WHERE new_add_delete = 'A' AND fieldvalue IS NOT NULL),
unflagged AS (
    SELECT * FROM base WHERE coalesce(sf_fieldname, 'Name') = 'Name'
    UNION ALL
    SELECT * FROM base ANTI JOIN added USING (magtemplates_id, row_id)
    WHERE sf_fieldname NOT IN ('Planning_Choice__c', 'Name')
    UNION ALL
    SELECT * EXCLUDE (style_level)
    FROM ${cell_records} r SEMI JOIN added USING (magtemplates_id, row_id)
    WHERE fieldvalue IS NOT NULL AND sf_fieldname <> 'Planning_Choice__c'
    UNION ALL ${fiber_records} UNION ALL ${description_records} UNION ALL ${name_records}
),
gathered AS (
    SELECT *, [magtemplates_id, row_id] AS tag
    FROM (FROM flagged UNION ALL SELECT *, NULL FROM unflagged)
)
${finished_records} UNION ${delete_notices}
