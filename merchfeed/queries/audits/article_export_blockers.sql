WITH english AS (SELECT * FROM master_records WHERE spras = 'E'),
explained AS (
    SELECT matnr, zz_style,
           CASE WHEN attyp IS NULL THEN 'no_type' WHEN attyp = '01' THEN 'generic'
                WHEN zz_style IS NULL THEN 'no_style'
                WHEN NOT EXISTS (FROM english t WHERE src = 'mamt' AND t.matnr = zz_style)
                THEN 'no_short_text'
                WHEN NOT EXISTS (FROM english t WHERE src = 'makt' AND t.matnr = zz_style)
                THEN 'no_description' END AS reason
    FROM ${clean_articles} a SEMI JOIN ${listing_pairs} l USING (matnr)
)
SELECT * FROM explained WHERE reason IS NOT NULL
