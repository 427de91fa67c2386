-- Names for the enclosing `choices`.
SELECT * REPLACE ('Name' AS sf_fieldname, 999 AS sort_order,
                  concat(magtemplates_id, fieldvalue) AS fieldvalue)
FROM choices
