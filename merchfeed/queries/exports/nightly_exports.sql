WITH finished (job, turn, records) AS (
    SELECT 'adoption', 1, count(*) FROM ${adoption_staging_run}
    UNION ALL SELECT 'articles', 2, count(*) FROM ${marketplace_article_export}
)
SELECT job, (SELECT max(id) FROM run_log) + turn AS id,
       arg_max(earlier.runtime, earlier.id) AS previous_watermark, ${run_time} AS runtime,
       finished.records, count(*) + 1 AS log_rows
FROM finished JOIN run_log earlier USING (job)
GROUP BY job, turn, finished.records
