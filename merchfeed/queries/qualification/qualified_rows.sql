WITH factors AS (
    SELECT magtemplates_id, row_id, 'delta' AS mode, matches AS factor FROM ${stylecolor_matches}
    UNION ALL
    SELECT magtemplates_id, row_id, 'initial', 1 FROM ${color_name_in_snapshot}
)
SELECT magtemplates_id, row_id, mode, sum(factor)::BIGINT AS copies
FROM ${rows_with_generic} g
JOIN ${adoption_channels} s USING (magtemplates_id, row_id)
JOIN factors USING (magtemplates_id, row_id, mode)
GROUP BY ALL
HAVING copies > 0
