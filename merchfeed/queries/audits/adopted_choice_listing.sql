WITH adopted AS (
    SELECT DISTINCT seasons_id, fieldvalue AS planning_choice
    FROM ${tracked_cells} c SEMI JOIN ${adoption_channels} s USING (magtemplates_id, row_id)
    WHERE fields_id = 3 AND fieldvalue IS NOT NULL
)
SELECT seasons_id, planning_choice, count(DISTINCT a.matnr) AS article_count,
       count(DISTINCT l.matnr) AS listed, count(DISTINCT p.matnr) AS priced,
       min(kbetr) AS min_price, max(kbetr) AS max_price
FROM adopted
LEFT JOIN articles a ON trim(a.zz_choiceid, ' ') = planning_choice
LEFT JOIN ${listing_pairs} l ON l.matnr = a.matnr
LEFT JOIN ${active_prices} p ON p.matnr = l.matnr AND kbetr IS NOT NULL
GROUP BY ALL
