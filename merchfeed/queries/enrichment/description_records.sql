-- Style descriptions for the enclosing `choices`.
WITH reported AS ${clean_reporting},
texts AS (
    SELECT *, 'Master_Style_Desc__c' AS label, 118 AS place, masterstyle_desc AS text FROM reported
    UNION ALL
    SELECT *, 'Generic_Description__c', 264, generic_desc FROM reported
)
SELECT c.* REPLACE (label AS sf_fieldname, place AS sort_order, text AS fieldvalue)
FROM choices c
JOIN texts t ON trim(t.planning_choice, ' ') = c.fieldvalue
            AND t.flex_year = c.season_year AND t.flex_season = c.season_name
WHERE text IS NOT NULL
