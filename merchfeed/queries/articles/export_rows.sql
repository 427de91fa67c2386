-- The export rows, with their `matnr`, for the enclosing `selected` listings.
WITH decoded AS (SELECT d.* FROM ${decode_attributes} d JOIN selected USING (matnr)),
options AS (
    SELECT matnr, map(list(attribute_name), list(texts)) AS texts
    FROM (SELECT matnr, attribute_name, list(attribute_value) AS texts FROM decoded GROUP BY ALL)
    GROUP BY ALL
)
SELECT matnr, nullif(ltrim(matnr, '0'), '') AS article, subbrand, subbrand_descr,
       prdha AS product_hierarchy, product_short_desc, level1, level1_desc, level2, level2_desc,
       matkl AS level3, level3_desc, size_us, collection, brgew AS gross_weight,
       ntgew AS net_weight, market_place, style_lifecycle, product_lifecycle, fabric_family,
       choice_family, plan_org, masterstyle, lining_level, ticket_price, treatment, coverage,
       structure, graphic, article AS name, color_marketing, subclass_name, generic_desc,
       generic_number, price_point, ean11 AS vendor_gtin, primary_prod_office
FROM selected
JOIN ${clean_articles} a USING (matnr)
JOIN ${article_style_texts} t USING (matnr)
JOIN ${article_dimensions} d USING (matnr)
JOIN ${size_lookup} s USING (matnr)
JOIN ${marketplace_and_lifecycle} l USING (matnr)
JOIN ${article_master_and_price} m USING (matnr)
LEFT JOIN options USING (matnr),
unnest(coalesce(texts['LININGLEVEL'], [NULL])) a1 (lining_level),
unnest(coalesce(texts['PRICEPOINT'], [NULL])) a2 (price_point),
unnest(coalesce(texts['TICKET'], [NULL])) a3 (ticket),
unnest(coalesce(texts['TREATMENT'], [NULL])) a4 (treatment),
unnest(coalesce(texts['COVERAGE_CH'], [NULL])) a5 (coverage),
unnest(coalesce(texts['STRUCTURE_CH'], [NULL])) a6 (structure),
unnest(coalesce(texts['GRAPHIC_CH'], [NULL])) a7 (graphic)
