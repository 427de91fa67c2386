SELECT a.matnr, nullif(concat(s.zz_size1, s.zz_size2), '') AS size_us
FROM ${clean_articles} a
LEFT JOIN article_chars c ON c.objek_trim = a.matnr AND c.atinn = 'SIZE' AND c.klart = '026'
LEFT JOIN ${clean_codes} s ON s.src = 'size' AND s.zz_size = c.atwrt
