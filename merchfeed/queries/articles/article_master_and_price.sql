SELECT a.matnr, m.zz_collect AS collection, m.zz_plcycle AS product_lifecycle,
       m.zz_fabfam AS fabric_family, m.zz_colfam AS choice_family, m.zz_planorg1 AS plan_org,
       m.zz_ptrnfmly AS masterstyle, m.zz_cmname AS color_marketing,
       m.zz_prmpoffic AS primary_prod_office, p.kbetr AS ticket_price
FROM ${clean_articles} a
LEFT JOIN ${clean_master} m ON m.src = 'artmas' AND m.matnr = a.matnr
LEFT JOIN ${active_prices} p ON p.matnr = a.matnr
LEFT JOIN ${clean_codes} s ON s.src = 'masterstyle' AND s.zz_ptrnfmly = trim(m.zz_ptrnfmly, ' ')
