WITH ranked AS (
    SELECT *, coalesce(fieldvalue, '') AS text,
           rank() OVER (PARTITION BY magtemplates_id, row_id, fields_id
                        ORDER BY modified_date DESC NULLS LAST) AS recency
    FROM mat_cells
)
SELECT magtemplates_id, row_id, fields_id, count(*) AS versions,
       count(DISTINCT text) AS distinct_values,
       CASE WHEN count(DISTINCT (text, create_date, modified_date)) = 1 THEN 'repeat'
            WHEN count(DISTINCT text) = 1 THEN 'resaved'
            WHEN count(DISTINCT text) FILTER (recency = 1) > 1 THEN 'tie'
            ELSE 'superseded' END AS kind
FROM ranked GROUP BY magtemplates_id, row_id, fields_id HAVING versions > 1
