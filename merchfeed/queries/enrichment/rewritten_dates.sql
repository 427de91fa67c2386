-- The enclosing `typed_records` with their dates rewritten, plus `raw_value` and `outcome`.
WITH ruled AS (
    SELECT *, fieldvalue AS raw_value,
           CASE WHEN length(fieldvalue) <= 9 AND len(string_split(fieldvalue, '-')) = 3 THEN 1
                WHEN contains(left(fieldvalue, 4), '/') AND sf_fieldname IN (
                    SELECT sf_fieldname FROM field_map WHERE text_date = 'Y') THEN 2
           END AS notation,
           CASE WHEN length(fieldvalue) <= 10 THEN fieldvalue
                WHEN contains(fieldvalue, ',') THEN nullif(split_part(fieldvalue, ',', 1), '')
           END AS date_text
    FROM typed_records
),
parsed AS (
    SELECT *,
           CASE WHEN notation = 1 AND regexp_full_match(date_text, ' *\d\d?-[A-Za-z]{3}-\d\d *')
                THEN try_strptime(regexp_replace(date_text, '-(\d\d)', '-20\1'), '%d-%b-%Y')
                WHEN notation = 2 AND regexp_full_match(date_text, ' *\d\d?/\d\d?/\d{4} *')
                     AND NOT contains(date_text, '/0000')
                THEN try_strptime(date_text, '%m/%d/%Y') END::DATE::VARCHAR AS iso
    FROM ruled
),
judged AS (
    SELECT *, CASE WHEN notation IS NULL THEN 'untouched' WHEN iso IS NOT NULL THEN 'converted'
                   WHEN date_text IS NULL THEN 'nulled' ELSE 'rejected' END AS outcome
    FROM parsed
)
SELECT * EXCLUDE (notation, date_text, iso)
         REPLACE (if(outcome = 'nulled', NULL, coalesce(iso, raw_value)) AS fieldvalue)
FROM judged
