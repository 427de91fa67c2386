-- Every planning choice cell of a tracked season, as a record.
SELECT magtemplates_id, row_id, 'Planning_Choice__c' AS sf_fieldname, fieldvalue,
       137 AS sort_order, create_date, modified_date,
       mag_name, brand_id, season_year, season_name, season_shortname
FROM ${tracked_cells} WHERE fields_id = 3
