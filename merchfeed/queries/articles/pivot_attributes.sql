WITH least_values AS (
    SELECT matnr, attribute_name, min(attribute_value) AS text,
           count(DISTINCT attribute_value) AS texts
    FROM ${decode_attributes} GROUP BY ALL
)
SELECT matnr,
       min(text) FILTER (attribute_name = 'LININGLEVEL') AS lining_level,
       min(text) FILTER (attribute_name = 'PRICEPOINT') AS price_point,
       min(text) FILTER (attribute_name = 'TICKET') AS ticket,
       min(text) FILTER (attribute_name = 'TREATMENT') AS treatment,
       min(text) FILTER (attribute_name = 'COVERAGE_CH') AS coverage,
       min(text) FILTER (attribute_name = 'STRUCTURE_CH') AS structure,
       min(text) FILTER (attribute_name = 'GRAPHIC_CH') AS graphic,
       count(*) FILTER (texts > 1) AS ambiguous
FROM least_values GROUP BY ALL
