-- Size runs for the enclosing `choices`.
WITH texts AS (
    SELECT DISTINCT magtemplates_id, row_id, made.*
    FROM ${clean_reporting} r, LATERAL (
        VALUES ('Stores_Color_Size_Run__c', 194, r.store_colorway_size_run),
               ('Digital_Color_Size_Run__c', 51, r.digital_clr_sz_prof_run),
               ('SEA_Size_Run__c', 151, r.sea_size_run),
               ('China_Color_Size_Run__c', 18, r.china_color_size_run)
    ) made (label, place, text)
    WHERE text IS NOT NULL
)
SELECT c.* REPLACE (label AS sf_fieldname, place AS sort_order, text AS fieldvalue,
                    profile.modified_date AS modified_date)
FROM choices c
JOIN texts USING (magtemplates_id, row_id)
JOIN mat_cells profile USING (magtemplates_id, row_id)
WHERE profile.fields_id = 130
