WITH sent AS (
    SELECT objek_trim AS matnr, last_update_ts FROM article_chars
    WHERE atinn = 'SIZE' AND klart = '026'
    UNION ALL
    SELECT objek, last_update_ts FROM article_chars
    WHERE atinn = 'STYLE_LIFECYCLE' OR atinn <> 'TICKET' AND atinn IN ${coded_attributes}
)
SELECT matnr, count(*) AS changed_values, max(sent.last_update_ts) AS changed_at
FROM sent
JOIN ${clean_articles} a USING (matnr)
SEMI JOIN ${listing_pairs} l USING (matnr)
ANTI JOIN ${changed_articles} c USING (matnr)
WHERE a.attyp <> '01' AND sent.last_update_ts > ${article_watermark}
GROUP BY ALL
