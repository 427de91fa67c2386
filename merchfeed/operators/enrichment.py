"""Build the enrichment records for each planning choice.

Every function takes counted choice records with their context, and returns new counted records
that inherit the choice's workbook row and dates. `like` is forwarded to `join_lookup`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchfeed import vocabulary as v
from merchfeed.functions.cells import (
    CHOICE_NAME_EXPR,
    ROW_KEY,
    WORKBOOK_ID,
    is_in_fields,
)
from merchfeed.functions.text import trimmed
from merchfeed.operators.counted import (
    COPIES,
    count_copies,
    join_counted,
    with_unit_copies,
)
from merchfeed.operators.fiber import get_choice_fiber_texts
from merchfeed.operators.joins import join_lookup
from merchfeed.operators.records import (
    CONTENT_COLUMNS,
    FLAG,
    STAGED_RECORD_COLUMNS,
    VANISHED,
    build_content_columns,
)
from merchfeed.operators.seasons import SEASON_KEY
from merchfeed.operators.sizing import materialize_if_large
from merchfeed.sources.tables import filter_by_source

# SQL expressions for values derived from the choice record alone. Rows are 1-based, as in the UI.
NAME_FIELDS = {v.NAME: CHOICE_NAME_EXPR}
FLAG_FIELDS = {v.CHANGE_FLAG: FLAG}
CONTEXT_FIELDS = {
    v.GROUP_NAME: "mag_name",
    v.SEASON_SHORTNAME: "season_shortname",
    v.SEASON_YEAR: "season_year",
    v.SEASON_NAME: "season_name",
    v.WORKBOOK_NUMBER: f"string({WORKBOOK_ID})",
    v.ROW_NUMBER: "string(row_id + 1)",
}

# Map each record type to its source column in the reporting view.
STYLE_DESCRIPTION_FIELDS = {
    v.MASTER_STYLE_DESCRIPTION: "masterstyle_desc",
    v.GENERIC_DESCRIPTION: "generic_desc",
}
ROW_LOOKUP_FIELDS = {
    v.SHARED_UNIQUE: "shared_unique",
    v.CATEGORY: "category_desc",
    v.COLOR_NAME: "color_marketing_name",
}
SIZE_RUN_FIELDS = {
    v.STORES_SIZE_RUN: "store_colorway_size_run",
    v.DIGITAL_SIZE_RUN: "digital_clr_sz_prof_run",
    v.SEA_SIZE_RUN: "sea_size_run",
    v.CHINA_SIZE_RUN: "china_color_size_run",
}


def build_name_records(choices: DataFrame) -> DataFrame:
    """Build the Name records that identify each workbook's choices in the target system."""
    return _explode_contents(choices, _build_content_array(NAME_FIELDS))


def build_flag_records(choices: DataFrame) -> DataFrame:
    """Build a change flag record per flagged choice; its value is null for a known choice."""
    return _explode_contents(choices, _build_content_array(FLAG_FIELDS))


def build_context_records(choices: DataFrame, codes: DataFrame) -> DataFrame:
    """Build each choice's group, season, workbook, row and (if in the code list) brand records."""
    return _explode_contents(
        _with_brands(choices, codes), _build_content_array(CONTEXT_FIELDS), "brands"
    )


def build_derived_records(choices: DataFrame, codes: DataFrame) -> DataFrame:
    """Build Name, flag and context records in one pass. Deletion notices get no Name record."""
    name_sql = f"if({VANISHED}, array(), {_build_content_array(NAME_FIELDS)})"
    return _explode_contents(
        _with_brands(choices, codes),
        name_sql,
        _build_content_array(FLAG_FIELDS | CONTEXT_FIELDS),
        "brands",
    )


def build_fiber_records(
    choices: DataFrame,
    articles: DataFrame,
    master: DataFrame,
    like: DataFrame | None = None,
) -> DataFrame:
    """Build fiber content records, deduplicating identical choice records first."""
    texts = get_choice_fiber_texts(articles, master)
    texts = with_unit_copies(
        texts.withColumns(build_content_columns(v.FIBER_CONTENT, F.col("fiber_text")))
    )
    distinct_choices = materialize_if_large(
        choices.selectExpr(*STAGED_RECORD_COLUMNS).distinct()
    )
    return _join_contents(
        with_unit_copies(distinct_choices), texts, ["planning_choice"], like
    )


def build_description_records(
    choices: DataFrame, reporting: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Build style description records, joining reporting rows of any workbook on choice and season."""
    join_keys = ["planning_choice", *SEASON_KEY]
    description_rows = reporting.select(
        trimmed("planning_choice"),
        "flex_year",
        "flex_season",
        *STYLE_DESCRIPTION_FIELDS.values(),
    ).toDF(*join_keys, *STYLE_DESCRIPTION_FIELDS.values())
    descriptions = count_copies(
        _unpivot(description_rows, join_keys, STYLE_DESCRIPTION_FIELDS),
        *join_keys,
        *CONTENT_COLUMNS,
    )
    return _join_contents(
        choices, descriptions, join_keys, like, source=description_rows
    )


def build_lookup_records(
    choices: DataFrame, reporting: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Build distinct sharing status, category and colour name records for each choice's row."""
    return _join_reporting_by_row(choices, reporting, ROW_LOOKUP_FIELDS, like)


def build_size_run_records(
    choices: DataFrame, reporting: DataFrame, cells: DataFrame
) -> DataFrame:
    """Build a record per distinct size run and size profile cell of each choice's row.

    A size run is derived from its size profile, so it takes that cell's `modified_date`.
    """
    size_runs = _join_reporting_by_row(
        choices, reporting, SIZE_RUN_FIELDS, like=cells
    ).drop("modified_date")
    profiles = cells.filter(is_in_fields(v.SIZE_PROFILE_FIELD))
    profile_dates = count_copies(profiles, *ROW_KEY, "modified_date")
    joined = join_counted(
        size_runs, profile_dates, ROW_KEY, like=cells, lookup_like=cells
    )
    return joined.selectExpr(*STAGED_RECORD_COLUMNS, COPIES)


def _build_content_struct(record_type: v.RecordType, value_sql: str) -> str:
    fields = zip(
        (f"'{record_type.name}'", value_sql, record_type.sort_order), CONTENT_COLUMNS
    )
    return f"struct({', '.join(f'{expr} AS {column}' for expr, column in fields)})"


def _build_content_array(value_exprs: Mapping[v.RecordType, str]) -> str:
    """Build a SQL array expression with one content struct per record type."""
    return f"array({', '.join(_build_content_struct(record_type, expr) for record_type, expr in value_exprs.items())})"


def _with_brands(choices: DataFrame, codes: DataFrame) -> DataFrame:
    """Add `brands`: an array with one content struct per code list entry matching `brand_id`."""
    brands_agg = F.expr(
        f"collect_list({_build_content_struct(v.BRAND, 'name')}) AS brands"
    )
    brand_lookup = (
        filter_by_source(codes, "brands")
        .groupBy(F.col("id").alias("brand_id"))
        .agg(brands_agg)
    )
    joined = join_lookup(choices, brand_lookup, "brand_id", "left")
    return joined.withColumn("brands", F.expr("coalesce(brands, array())"))


def _explode_contents(choices: DataFrame, *content_arrays: str) -> DataFrame:
    inherited_columns = [
        name for name in STAGED_RECORD_COLUMNS if name not in CONTENT_COLUMNS
    ]
    return choices.selectExpr(
        *inherited_columns, COPIES, f"inline(concat({', '.join(content_arrays)}))"
    )


def _unpivot(
    reporting: DataFrame, keys: Sequence[str], columns: Mapping[v.RecordType, str]
) -> DataFrame:
    contents = reporting.selectExpr(*keys, f"inline({_build_content_array(columns)})")
    return contents.filter(F.isnotnull("fieldvalue"))


def _join_reporting_by_row(
    choices: DataFrame,
    reporting: DataFrame,
    columns: Mapping[v.RecordType, str],
    like: DataFrame | None,
) -> DataFrame:
    values = with_unit_copies(_unpivot(reporting, ROW_KEY, columns).distinct())
    return _join_contents(choices, values, ROW_KEY, like, source=reporting)


def _join_contents(
    choices: DataFrame,
    contents: DataFrame,
    join_keys: Sequence[str],
    like: DataFrame | None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Replace each choice record's content columns with those of its matches in counted `contents`."""
    base_records = choices.withColumnRenamed("fieldvalue", "planning_choice").drop(
        *CONTENT_COLUMNS
    )
    contents = contents.select(*join_keys, *CONTENT_COLUMNS, COPIES)
    joined = join_counted(
        base_records, contents, join_keys, like=like, lookup_like=source
    )
    return joined.selectExpr(*STAGED_RECORD_COLUMNS, COPIES)
