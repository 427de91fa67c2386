-- The records of the enclosing `delta`, which have a `tag`, whose tag has no filled choice.
SELECT * EXCLUDE (tag) FROM delta
QUALIFY count(fieldvalue) FILTER (sf_fieldname = 'Planning_Choice__c') OVER (PARTITION BY tag) = 0
