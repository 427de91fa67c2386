SELECT CASE grouping(seasons_id, brand_id) WHEN 0 THEN 'brand' WHEN 1 THEN 'season' ELSE 'all' END
       AS level, seasons_id, brand_id, count(*) AS planned,
       count(*) FILTER (has_generic) AS with_generic,
       count(*) FILTER (has_generic AND has_color) AS with_color,
       count(*) FILTER (has_generic AND has_color AND has_stamp) AS adopted,
       count(*) FILTER (has_generic AND has_color AND has_stamp AND has_choice) AS with_choice
FROM ${row_conditions} GROUP BY ROLLUP (seasons_id, brand_id) HAVING planned > 0
