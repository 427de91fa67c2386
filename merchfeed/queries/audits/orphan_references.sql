WITH codes AS ${clean_codes},
master AS ${clean_master},
tested (link, key, found) AS (
    SELECT 'cell_workbook', magtemplates_id::VARCHAR, magtemplates_id IN (SELECT id FROM workbooks)
    FROM mat_cells
    UNION ALL
    SELECT 'cell_field', fields_id::VARCHAR, fields_id IN (SELECT fields_id FROM field_map)
    FROM mat_cells
    UNION ALL
    SELECT 'ledger_workbook', magtemplates_id::VARCHAR,
           magtemplates_id IN (SELECT id FROM workbooks)
    FROM adoption_ledger
    UNION ALL
    SELECT 'workbook_season', seasons_id::VARCHAR, seasons_id IN (SELECT id FROM seasons)
    FROM workbooks
    UNION ALL
    SELECT 'workbook_brand', brand_id::VARCHAR,
           brand_id IN (SELECT id FROM codes WHERE src = 'brands')
    FROM workbooks
    UNION ALL
    SELECT 'article_style', nullif(zz_style, ''), zz_style IN (SELECT matnr FROM articles)
    FROM articles
    UNION ALL
    SELECT 'article_subclass', nullif(zz_subclass1, ''),
           zz_subclass1 IN (SELECT zz_subclass FROM codes WHERE src = 'hierarchy')
    FROM articles
    UNION ALL
    SELECT 'characteristic_article', nullif(objek, ''), objek IN (SELECT matnr FROM articles)
    FROM article_chars
    UNION ALL
    SELECT 'spec_root', recnroot, recnroot IN (SELECT recnroot FROM master WHERE src = 'estvh')
    FROM master WHERE src = 'estmj'
),
links AS (
    SELECT unnest(['cell_workbook', 'cell_field', 'ledger_workbook', 'workbook_season',
                   'workbook_brand', 'article_style', 'article_subclass', 'characteristic_article',
                   'spec_root']) AS link
)
SELECT link, count(tested.link) AS checked, count(tested.link) - count(key) AS null_keys,
       count(key) FILTER (found IS NOT TRUE) AS orphans,
       count(DISTINCT key) FILTER (found IS NOT TRUE) AS orphan_keys
FROM links LEFT JOIN tested USING (link) GROUP BY link
