WITH selected AS ${listing_pairs},
least_values AS (SELECT matnr, min(COLUMNS(* EXCLUDE (matnr))) FROM ${export_rows} GROUP BY matnr)
SELECT * REPLACE ('YES' AS market_place),
       if(matnr IN (SELECT matnr FROM ${changed_articles}), ${run_time}, ${article_watermark})
       AS loaded_at
FROM least_values
