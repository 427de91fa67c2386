SELECT magtemplates_id, row_id, fieldvalue AS planning_choice, max(matnr) AS article,
       count(*) AS candidates
FROM (SELECT DISTINCT magtemplates_id, row_id, fieldvalue FROM ${tracked_choices}) c
JOIN ${clean_articles} a ON trim(a.zz_choiceid, ' ') = c.fieldvalue
GROUP BY ALL
