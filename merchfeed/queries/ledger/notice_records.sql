-- Delete notices for the enclosing `entries`. The constants stand in for the vanished row.
SELECT 999999::BIGINT AS mag_id, 'MAG_DELETE' AS mag_name, magtemplates_id,
       'MAGTEMPLATES_DELETE' AS magtemplates_name, 999999::BIGINT AS row_id,
       999999::BIGINT AS brand_id, 'BRAND_DELETE' AS brand_name, 999999::BIGINT AS seasons_id,
       '9999' AS season_year, 'SEASON_DELETE' AS season_name, '9999' AS season_shortname,
       'Planning_Choice__c' AS sf_fieldname, planning_choice AS fieldvalue, 137 AS sort_order,
       magtemplates_id AS segment_count, ${run_time} AS create_date, ${run_time} AS modified_date,
       NULL::VARCHAR AS status, 'D' AS new_add_delete
FROM ${gone_entries}
