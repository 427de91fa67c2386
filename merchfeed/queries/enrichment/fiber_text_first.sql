WITH master AS ${clean_master}
SELECT DISTINCT ON (link.matnr) link.matnr, left(content.header, 1000) AS fiber_text
FROM master link
JOIN master head ON head.src = 'estvh' AND head.recnroot = link.recnroot
JOIN master instance ON instance.src = 'estva' AND instance.recntvh = head.recn
JOIN master content ON content.src = 'estdf' AND content.recnmst = instance.recn
JOIN master lang ON lang.src = 'ausp_ehs' AND left(lang.objek, 20) = instance.recn
WHERE link.src = 'estmj' AND link.matnr IS NOT NULL AND content.textcat = 'Z_INT_FB_P'
  AND lang.atinn = 'Z_INT_LANG' AND lang.atwrt = 'EN'
ORDER BY link.upddat NULLS LAST, fiber_text NULLS LAST
