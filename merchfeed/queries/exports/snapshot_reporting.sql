SELECT * FROM ${clean_reporting}
