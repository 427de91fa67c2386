SELECT ${earlier_run_time} AS runtime, ${article_watermark} AS watermark, count(*) AS records
FROM ${marketplace_article_export}
UNION ALL
SELECT ${run_time}, ${earlier_run_time}, count(*)
FROM (WITH run_log AS (SELECT 1 AS id, 'articles' AS job, ${earlier_run_time} AS runtime)
      SELECT * FROM ${marketplace_article_export})
