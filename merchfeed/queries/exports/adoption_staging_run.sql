WITH base AS ${stage_union},
choices AS (SELECT * FROM base WHERE sf_fieldname = 'Planning_Choice__c'),
flagged AS (SELECT * EXCLUDE (reason) FROM ${flagged_choices}),
enriched AS (
    SELECT * FROM base WHERE sf_fieldname IS DISTINCT FROM 'Planning_Choice__c'
    UNION ALL ${fiber_records} UNION ALL ${description_records} UNION ALL ${name_records}
),
entries AS (${clean_ledger} UNION ALL ${ledger_add_initial}),
gathered AS (
    SELECT *, concat(magtemplates_id, row_id) AS tag
    FROM (FROM flagged
          UNION ALL
          SELECT *, NULL FROM enriched
          WHERE coalesce(sf_fieldname, 'Name') = 'Name'
             OR concat(magtemplates_id, row_id) NOT IN ${added_tags}
          UNION ALL
          SELECT *, NULL FROM ${restage_added_rows}
          UNION ALL ${notice_records})
)
SELECT * FROM ${finished_records}
