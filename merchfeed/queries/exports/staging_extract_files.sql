SELECT segment_count, count(*) AS records, count(DISTINCT row_id) AS recordsets,
       count(*) - count(fieldvalue) AS null_values,
       coalesce(sum(length(fieldvalue)), 0)::BIGINT AS value_chars,
       max(modified_date) AS last_modified
FROM ${adoption_staging_run} GROUP BY ALL
