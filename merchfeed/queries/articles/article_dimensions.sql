WITH codes AS ${clean_codes}
SELECT a.matnr, b.zz_subrand1 AS subbrand, b.descr AS subbrand_descr, h.zz_sector AS level1,
       h.zz_sec_desc AS level1_desc, h.zz_category AS level2, h.zz_cat_desc AS level2_desc,
       h.zz_class_desc AS level3_desc, h.zz_subclass_desc AS subclass_name
FROM ${clean_articles} a
LEFT JOIN codes h ON h.src = 'hierarchy' AND h.zz_subclass = a.zz_subclass1
LEFT JOIN codes b ON b.src = 'subbrand' AND b.zz_subrand1 = a.zz_subrand1
LEFT JOIN codes s ON s.src = 'subclass' AND s.zz_subclass1 = a.zz_subclass1
LEFT JOIN codes c1 ON c1.src = 'color' AND c1.zz_color = a.zz_choice
LEFT JOIN codes c2 ON c2.src = 'color' AND c2.zz_color = a.zz_choice
