-- Every article with each of its marketplace listings.
SELECT matnr, a.last_update_ts AS article_ts, c.last_update_ts AS characteristic_ts
FROM ${clean_articles} a JOIN article_chars c ON c.objek = a.matnr
WHERE c.atinn = 'MARKETPLACE' AND c.atwrt = '0001'
