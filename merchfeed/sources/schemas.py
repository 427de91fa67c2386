"""Declared schemas of the input tables and of the two export targets."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(13, 3)


class SchemaError(ValueError):
    """Raised when a declared column is missing from a stored table or has the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _string_columns(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, TEXT)


INPUT_SCHEMAS = {
    "mat_cells": _build_schema(
        magtemplates_id=LONG,
        row_id=LONG,
        fields_id=INT,
        fieldvalue=TEXT,
        create_date=TIME,
        modified_date=TIME,
    ),
    "workbooks": _build_schema(
        id=LONG,
        mag_id=LONG,
        mag_name=TEXT,
        templates_name=TEXT,
        brand_id=LONG,
        brand_name=TEXT,
        seasons_id=LONG,
        **_string_columns("season_year", "season_name", "season_shortname"),
    ),
    "seasons": _build_schema(
        id=LONG,
        **_string_columns(
            "year", "name", "shortname", "track_delta", "initial_data_loaded"
        ),
    ),
    "field_map": _build_schema(
        fields_id=INT,
        sf_fieldname=TEXT,
        sort_order=INT,
        style_level=TEXT,
        text_date=TEXT,
    ),
    "adoption_ledger": _build_schema(
        magtemplates_id=LONG, planning_choice=TEXT, date_created=TIME
    ),
    "run_log": _build_schema(id=LONG, job=TEXT, runtime=TIME, records=LONG),
    "mat_reporting": _build_schema(
        magtemplates_id=LONG,
        row_id=LONG,
        **_string_columns(
            "season_shortname", "flex_year", "flex_season", "planning_choice"
        ),
        **_string_columns("color_marketing_name", "masterstyle_desc", "generic_desc"),
        **_string_columns("shared_unique", "category_desc"),
        **_string_columns("store_colorway_size_run", "digital_clr_sz_prof_run"),
        **_string_columns("sea_size_run", "china_color_size_run"),
    ),
    "stylecolors": _build_schema(
        **_string_columns("zz_plmid", "zz_choiceid", "flex_year", "flex_season")
    ),
    "articles": _build_schema(
        **_string_columns("matnr", "attyp", "zz_style", "zz_choiceid", "zz_choice"),
        **_string_columns("prdha", "matkl", "zz_subclass1", "zz_subrand1", "ean11"),
        brgew=AMOUNT,
        ntgew=AMOUNT,
        last_update_ts=TIME,
    ),
    "article_chars": _build_schema(
        **_string_columns("objek", "objek_trim", "atinn", "atzhl", "klart", "atwrt"),
        last_update_ts=TIME,
    ),
    "master_records": _build_schema(
        **_string_columns("src", "matnr", "spras", "maktm", "maktx"),
        **_string_columns(
            "zz_collect", "zz_plcycle", "zz_fabfam", "zz_colfam", "zz_planorg1"
        ),
        **_string_columns(
            "zz_ptrnfmly", "zz_cmname", "zz_prmpoffic", "vkorg", "status"
        ),
        kbetr=AMOUNT,
        **_string_columns("recnmst", "textcat", "header", "objek", "atinn", "atwrt"),
        **_string_columns("recn", "recntvh", "recnroot"),
        upddat=TIME,
    ),
    "code_lists": _build_schema(
        src=TEXT,
        id=LONG,
        **_string_columns("name", "atinn", "atnam", "atzhl", "spras", "atwtb"),
        **_string_columns(
            "zz_subclass", "zz_sector", "zz_sec_desc", "zz_category", "zz_cat_desc"
        ),
        **_string_columns(
            "zz_class_desc", "zz_subclass_desc", "zz_size", "zz_size1", "zz_size2"
        ),
        **_string_columns(
            "zz_subrand1", "descr", "zz_color", "zz_subclass1", "zz_ptrnfmly"
        ),
    ),
}

STAGING_SCHEMA = _build_schema(
    mag_id=LONG,
    mag_name=TEXT,
    magtemplates_id=LONG,
    magtemplates_name=TEXT,
    row_id=LONG,
    brand_id=LONG,
    brand_name=TEXT,
    seasons_id=LONG,
    **_string_columns(
        "season_year", "season_name", "season_shortname", "sf_fieldname", "fieldvalue"
    ),
    sort_order=INT,
    segment_count=LONG,
    create_date=TIME,
    modified_date=TIME,
    status=TEXT,
    new_add_delete=TEXT,
)

ARTICLE_EXPORT_SCHEMA = _build_schema(
    **_string_columns(
        "article",
        "subbrand",
        "subbrand_descr",
        "product_hierarchy",
        "product_short_desc",
    ),
    **_string_columns(
        "level1", "level1_desc", "level2", "level2_desc", "level3", "level3_desc"
    ),
    **_string_columns("size_us", "collection"),
    gross_weight=AMOUNT,
    net_weight=AMOUNT,
    **_string_columns(
        "market_place", "style_lifecycle", "product_lifecycle", "fabric_family"
    ),
    **_string_columns("choice_family", "plan_org", "masterstyle", "lining_level"),
    ticket_price=AMOUNT,
    **_string_columns(
        "treatment", "coverage", "structure", "graphic", "name", "color_marketing"
    ),
    **_string_columns(
        "subclass_name", "generic_desc", "generic_number", "price_point", "vendor_gtin"
    ),
    primary_prod_office=TEXT,
)


def require_columns(table: str, actual_schema: StructType) -> None:
    """Raise `SchemaError` on missing columns or type mismatches. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in INPUT_SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
