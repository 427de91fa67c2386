SELECT a.matnr, max(c.last_update_ts) AS changed_at
FROM ${clean_articles} a JOIN article_chars c ON c.objek = a.matnr AND c.atinn = 'MARKETPLACE'
WHERE c.last_update_ts > ${article_watermark}
  AND a.matnr NOT IN (SELECT matnr FROM ${listing_pairs})
GROUP BY ALL
