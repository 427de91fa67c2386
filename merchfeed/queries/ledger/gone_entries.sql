-- Those of the enclosing `entries` whose choice no tracked workbook holds.
SELECT e.* FROM entries e
ANTI JOIN ${tracked_choices} c
    ON c.magtemplates_id = e.magtemplates_id AND c.fieldvalue = e.planning_choice
