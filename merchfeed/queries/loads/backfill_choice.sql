WITH delta AS (SELECT *, concat(magtemplates_id, row_id) AS tag FROM ${stage_delta})
SELECT * FROM ${backfill_records}
