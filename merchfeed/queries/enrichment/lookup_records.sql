-- Sharing status, category and colour name for the enclosing `choices`.
WITH texts AS (
    SELECT DISTINCT magtemplates_id, row_id, made.*
    FROM ${clean_reporting} r, LATERAL (
        VALUES ('Shared_Unique__c', 994, r.shared_unique),
               ('SAP_Category_Desc__c', 993, r.category_desc),
               ('Flex_Color_Marketing_Name__c', 992, r.color_marketing_name)
    ) made (label, place, text)
    WHERE text IS NOT NULL
)
SELECT c.* REPLACE (label AS sf_fieldname, place AS sort_order, text AS fieldvalue)
FROM choices c JOIN texts USING (magtemplates_id, row_id)
