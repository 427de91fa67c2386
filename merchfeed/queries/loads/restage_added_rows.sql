SELECT * EXCLUDE (style_level) FROM ${cell_records}
WHERE fieldvalue IS NOT NULL AND sf_fieldname <> 'Planning_Choice__c'
  AND concat(magtemplates_id, row_id) IN ${added_tags}
