SELECT * EXCLUDE (mode) FROM ${qualified_records}
WHERE mode = 'delta' AND modified_date > ${adoption_watermark}
