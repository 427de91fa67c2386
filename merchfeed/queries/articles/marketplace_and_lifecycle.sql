WITH chars AS ${clean_characteristics}
SELECT a.matnr, if(m.atwrt = '0001', 'YES', 'NO') AS market_place, l.atwrt AS style_lifecycle
FROM ${clean_articles} a
LEFT JOIN chars m ON m.objek = a.matnr AND m.atinn = 'MARKETPLACE'
LEFT JOIN chars l ON l.objek = a.matnr AND l.atinn = 'STYLE_LIFECYCLE'
