WITH codes AS ${clean_codes}
SELECT a.matnr, c.atinn AS attribute_name, texts.atwtb AS attribute_value
FROM ${clean_characteristics} c
JOIN articles a ON a.matnr = c.objek
JOIN codes named ON named.src = 'cabn' AND named.atnam = c.atinn
JOIN codes counters ON counters.src = 'cawn' AND counters.atinn = named.atinn
                   AND counters.atzhl = lpad(c.atzhl, 4, '0')
JOIN codes texts ON texts.src = 'cawnt' AND texts.atinn = named.atinn
                AND texts.atzhl = counters.atzhl
WHERE c.atinn IN ${coded_attributes}
