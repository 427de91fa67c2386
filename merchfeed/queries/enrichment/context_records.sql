-- Group, season, workbook, row and brand for the enclosing `choices`.
SELECT c.* REPLACE (label AS sf_fieldname, place AS sort_order, text AS fieldvalue)
FROM choices c, LATERAL (
    VALUES ('MAG_Name__c', 998, c.mag_name),
           ('SEASON_SHORTNAME__c', 997, c.season_shortname),
           ('Season_Year__c', 996, c.season_year),
           ('Season_Name__c', 995, c.season_name),
           ('Magtemplates_Id__c', 990, c.magtemplates_id::VARCHAR),
           ('Row_Id__c', 989, (c.row_id + 1)::VARCHAR)
) made (label, place, text)
UNION ALL
SELECT c.* REPLACE ('Brand__c' AS sf_fieldname, 991 AS sort_order, b.name AS fieldvalue)
FROM choices c JOIN ${clean_codes} b ON b.src = 'brands' AND b.id = c.brand_id
