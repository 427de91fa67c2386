-- Fiber content for the enclosing `choices`.
SELECT c.* REPLACE ('Fiber_Content__c' AS sf_fieldname, 263 AS sort_order,
                    t.fiber_text AS fieldvalue)
FROM (SELECT DISTINCT * FROM choices) c
JOIN (SELECT trim(zz_choiceid, ' ') AS choice, max(matnr) AS matnr
      FROM ${clean_articles} GROUP BY ALL) a ON a.choice = c.fieldvalue
JOIN ${fiber_text_first} t USING (matnr)
