WITH placed AS (
    SELECT matnr, coalesce(min(h.zz_category), 'NONE') AS category
    FROM ${clean_articles} a
    SEMI JOIN ${listing_pairs} l USING (matnr)
    LEFT JOIN ${clean_codes} h ON h.src = 'hierarchy' AND h.zz_subclass = a.zz_subclass1
    GROUP BY matnr
),
tested AS (
    SELECT category, attribute_name,
           EXISTS (FROM article_chars WHERE objek = p.matnr
                   AND atinn = n.attribute_name) AS has_code,
           EXISTS (FROM ${decode_attributes} d WHERE d.matnr = p.matnr
                   AND d.attribute_name = n.attribute_name
                   AND attribute_value IS NOT NULL) AS has_text
    FROM placed p, ${coded_attributes} n
)
SELECT category, attribute_name, count(*) AS listed, count(*) FILTER (has_code) AS coded,
       count(*) FILTER (has_text) AS decoded, decoded / listed AS decoded_share
FROM tested GROUP BY category, attribute_name
