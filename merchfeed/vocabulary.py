"""Codes and names shared with the planning system, the article master and the downstream system.

These values are part of the interface to those systems and must not be changed on one side only.
"""

from typing import NamedTuple

# `fields_id` values of workbook fields with special meaning.
STYLE_FIELD = 1
COLOR_FIELD = 2
CHOICE_FIELD = 3
GENERIC_FIELD = 6
PRICE_FIELD = 21
COST_FIELD = 22
UNITS_FIELD = 30
NEWNESS_FIELD = 60
PRIORITY_FIELD = 90
SIZE_PROFILE_FIELD = 130
CHANNEL_STAMP_FIELDS = {"stores": 184, "digital": 185, "international": 186}
STAMP_FIELDS = tuple(CHANNEL_STAMP_FIELDS.values())


class RecordType(NamedTuple):
    """Name and sort order of a record in the adoption export."""

    name: str
    sort_order: int


# Record types generated by the adoption export; all others are named by the field map.
CHOICE = RecordType("Planning_Choice__c", 137)
FIBER_CONTENT = RecordType("Fiber_Content__c", 263)
MASTER_STYLE_DESCRIPTION = RecordType("Master_Style_Desc__c", 118)
GENERIC_DESCRIPTION = RecordType("Generic_Description__c", 264)
NAME = RecordType("Name", 999)
GROUP_NAME = RecordType("MAG_Name__c", 998)
SEASON_SHORTNAME = RecordType("SEASON_SHORTNAME__c", 997)
SEASON_YEAR = RecordType("Season_Year__c", 996)
SEASON_NAME = RecordType("Season_Name__c", 995)
SHARED_UNIQUE = RecordType("Shared_Unique__c", 994)
CATEGORY = RecordType("SAP_Category_Desc__c", 993)
COLOR_NAME = RecordType("Flex_Color_Marketing_Name__c", 992)
BRAND = RecordType("Brand__c", 991)
WORKBOOK_NUMBER = RecordType("Magtemplates_Id__c", 990)
ROW_NUMBER = RecordType("Row_Id__c", 989)
CHANGE_FLAG = RecordType("NEW_ADD_DELETE__c", 988)
STORES_SIZE_RUN = RecordType("Stores_Color_Size_Run__c", 194)
DIGITAL_SIZE_RUN = RecordType("Digital_Color_Size_Run__c", 51)
SEA_SIZE_RUN = RecordType("SEA_Size_Run__c", 151)
CHINA_SIZE_RUN = RecordType("China_Color_Size_Run__c", 18)

# Change flags for a planning choice, and the status of a record pending delivery.
NEW = "N"
ADDED = "A"
DELETED = "D"
PENDING_DELIVERY = "N"

# Placeholder values for delete records, whose source workbook row no longer exists.
DELETE_PLACEHOLDERS = {
    "mag_id": 999999,
    "mag_name": "MAG_DELETE",
    "magtemplates_name": "MAGTEMPLATES_DELETE",
    "row_id": 999999,
    "brand_id": 999999,
    "brand_name": "BRAND_DELETE",
    "seasons_id": 999999,
    "season_year": "9999",
    "season_name": "SEASON_DELETE",
    "season_shortname": "9999",
}

# Job names in the run log.
ADOPTION_JOB = "adoption"
ARTICLE_JOB = "articles"

# Article characteristics whose values are stored as text.
MARKETPLACE = "MARKETPLACE"
STYLE_LIFECYCLE = "STYLE_LIFECYCLE"
SIZE = "SIZE"

# Article characteristics stored as a code list lookup key (counter), mapped to their column names.
CODED_ATTRIBUTES = {
    "LININGLEVEL": "lining_level",
    "PRICEPOINT": "price_point",
    "TICKET": "ticket",
    "TREATMENT": "treatment",
    "COVERAGE_CH": "coverage",
    "STRUCTURE_CH": "structure",
    "GRAPHIC_CH": "graphic",
}
PRICE_POINT = "PRICEPOINT"
COUNTER_DIGITS = 4

# Article master codes.
LISTED = "0001"
GENERIC_ARTICLE_TYPE = "01"
SIZE_CLASS_TYPE = "026"
TEXT_LANGUAGE = "E"
PRICE_SALES_ORGANISATION = "1108"
ACTIVE_PRICE = "A"

# Codes and field widths of the fiber content specification records.
FIBER_TEXT_CATEGORY = "Z_INT_FB_P"
LANGUAGE_CHARACTERISTIC = "Z_INT_LANG"
FIBER_LANGUAGE = "EN"
INSTANCE_KEY_LENGTH = 20
FIBER_FIELD_LENGTH = 1000
