SELECT magtemplates_id, row_id,
       max(fieldvalue) FILTER (fields_id = 1) AS plm_id,
       max(fieldvalue) FILTER (fields_id = 2) AS color_code,
       max(fieldvalue) FILTER (fields_id = 3) AS planning_choice,
       max(fieldvalue) FILTER (fields_id = 6) AS generic_number,
       max(fieldvalue) FILTER (fields_id = 130) AS size_profile,
       max(fieldvalue) FILTER (fields_id = 184) AS stores_stamp,
       max(fieldvalue) FILTER (fields_id = 185) AS digital_stamp,
       max(fieldvalue) FILTER (fields_id = 186) AS intl_stamp,
       count(fieldvalue) AS filled_fields, max(modified_date) AS last_modified
FROM ${stream_cell_upsert} GROUP BY ALL
