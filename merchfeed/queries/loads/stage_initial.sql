SELECT * EXCLUDE (mode) FROM ${qualified_records} WHERE mode = 'initial'
