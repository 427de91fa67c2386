WITH english AS (SELECT * FROM ${clean_master} WHERE spras = 'E')
SELECT a.matnr, a.zz_style AS generic_number, short.maktm AS product_short_desc,
       long.maktx AS generic_desc
FROM ${clean_articles} a
JOIN english short ON short.src = 'mamt' AND short.matnr = a.zz_style
JOIN english long ON long.src = 'makt' AND long.matnr = a.zz_style
WHERE a.attyp <> '01'
