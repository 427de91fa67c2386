WITH stored_ledger AS ${ledger_after_run},
stored_seasons AS ${seasons_after_run},
jobs (job) AS (VALUES ('adoption'), ('articles'))
SELECT 'adoption' AS job, 1 AS step, ${adoption_watermark} AS previous_watermark,
       ${earlier_run_time} AS runtime, count(*) AS records
FROM ${adoption_staging_run}
UNION ALL
SELECT 'articles', 1, ${article_watermark}, ${earlier_run_time}, count(*)
FROM ${marketplace_article_export}
UNION ALL
SELECT job, 2, ${earlier_run_time}, ${rewound_time}, 0 FROM jobs
UNION ALL (
    WITH adoption_ledger AS (FROM stored_ledger),
    seasons AS (FROM stored_seasons),
    run_log AS (SELECT 1 AS id, job, ${rewound_time} AS runtime FROM jobs)
    SELECT 'adoption', 3, ${rewound_time}, ${run_time}, count(*) FROM ${adoption_staging_run}
    UNION ALL
    SELECT 'articles', 3, ${rewound_time}, ${run_time}, count(*) FROM ${marketplace_article_export}
)
