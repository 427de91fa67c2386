WITH RECURSIVE typed AS (
    SELECT magtemplates_id, row_id, if(fields_id = 1, 'plm', 'generic') AS kind,
           trim(fieldvalue, ' ') AS code, concat(kind, ':', code) AS node
    FROM mat_cells WHERE fields_id IN (1, 6) AND code <> ''
),
links AS (
    SELECT DISTINCT a.node, b.node AS neighbour
    FROM typed a JOIN typed b USING (magtemplates_id, row_id) WHERE a.kind <> b.kind
),
reached (kind, code, node) AS (
    SELECT kind, code, node FROM typed
    UNION
    SELECT kind, code, neighbour FROM reached JOIN links USING (node)
)
SELECT kind, code, min(node) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
