WITH tested AS (
    SELECT *, article_ts > ${article_watermark} AS article_changed,
           characteristic_ts > ${article_watermark} AS listing_changed
    FROM ${listing_pairs}
)
SELECT matnr,
       CASE WHEN bool_or(article_changed) AND bool_or(listing_changed) THEN 'both'
            WHEN bool_or(article_changed) THEN 'article' ELSE 'listing' END AS cause,
       max(greatest(article_ts, characteristic_ts)) AS changed_at
FROM tested GROUP BY matnr HAVING bool_or(article_changed OR listing_changed)
