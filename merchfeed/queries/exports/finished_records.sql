-- The enclosing `gathered` records, which have a `tag`, as they are sent: only those of named
-- tags, with the records that accompany their choices, and with dates rewritten.
WITH kept AS (
    SELECT * EXCLUDE (tag) FROM gathered
    QUALIFY count(fieldvalue) FILTER (sf_fieldname = 'Name') OVER (PARTITION BY tag) > 0
),
choices AS (SELECT * REPLACE ('N' AS status) FROM kept WHERE sf_fieldname = 'Planning_Choice__c'),
companions AS (
    ${context_records} UNION ALL ${lookup_records} UNION ALL ${size_run_records}
    UNION ALL
    SELECT * REPLACE ('NEW_ADD_DELETE__c' AS sf_fieldname, 988 AS sort_order,
                      new_add_delete AS fieldvalue)
    FROM choices
),
typed_records AS (FROM kept UNION ALL SELECT * REPLACE (NULL AS new_add_delete) FROM companions)
SELECT * EXCLUDE (raw_value, outcome) FROM ${rewritten_dates}
