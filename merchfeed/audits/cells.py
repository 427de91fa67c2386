"""Data quality checks for workbook cells, and a snapshot of their latest values."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchfeed import vocabulary as v
from merchfeed.functions.cells import (
    CELL_KEY,
    CHOICE_NAME_EXPR,
    ROW_KEY,
    WORKBOOK_ID,
    is_in_fields,
    build_row_tag,
    get_field_value,
)
from merchfeed.functions.text import trimmed
from merchfeed.functions.times import timestamp_literal
from merchfeed.operators.joins import add_match_flag, join_lookup, union_all
from merchfeed.operators.seasons import get_workbook_context
from merchfeed.operators.sizing import materialize_if_large
from merchfeed.sources.workspace import materialize

KEY_FIELDS = (v.STYLE_FIELD, v.COLOR_FIELD, v.CHOICE_FIELD, v.GENERIC_FIELD)
WIDE_COLUMNS = {
    "plm_id": v.STYLE_FIELD,
    "color_code": v.COLOR_FIELD,
    "planning_choice": v.CHOICE_FIELD,
    "generic_number": v.GENERIC_FIELD,
    "size_profile": v.SIZE_PROFILE_FIELD,
    "stores_stamp": v.CHANNEL_STAMP_FIELDS["stores"],
    "digital_stamp": v.CHANNEL_STAMP_FIELDS["digital"],
    "intl_stamp": v.CHANNEL_STAMP_FIELDS["international"],
}


def with_error_reason(
    cells: DataFrame, workbooks: DataFrame, seasons: DataFrame, now: datetime
) -> DataFrame:
    """Add the first `reason` an export would drop or misread each cell, or null if it is valid.

    Only invalid workbooks are joined. There are few of them, which can avoid shuffling the cells.
    """
    season_ids = seasons.select(F.col("id").alias("seasons_id"))
    flagged_workbooks = add_match_flag(
        get_workbook_context(workbooks), season_ids, "in_season"
    )
    referenced_workbooks = (
        cells.select(WORKBOOK_ID)
        .distinct()
        .join(flagged_workbooks, WORKBOOK_ID, "left")
    )
    in_season = F.col("in_season")
    error = F.when(in_season.isNull(), "unknown_workbook").when(
        ~in_season, "unknown_season"
    )
    invalid_workbooks = materialize(
        referenced_workbooks.select(WORKBOOK_ID, error.alias("workbook_fault")).dropna()
    )

    flagged_cells = join_lookup(cells, invalid_workbooks, WORKBOOK_ID, "left")
    created_at = F.col("create_date")
    modified_at = F.col("modified_date")
    value = F.col("fieldvalue")
    reason = (
        F.when(F.isnotnull("workbook_fault"), F.col("workbook_fault"))
        .when(created_at.isNull() | modified_at.isNull(), "missing_date")
        .when(modified_at < created_at, "modified_before_created")
        .when(modified_at > timestamp_literal(now), "future_date")
        .when(is_in_fields(*KEY_FIELDS) & (value != F.trim(value)), "padded_key")
    )
    return flagged_cells.select(*cells.columns, reason.alias("reason"))


def find_duplicate_cells(cells: DataFrame) -> DataFrame:
    """Return duplicate cell keys and classify how their versions differ.

    `kind` is `repeat` if they are identical, `resaved` if only dates differ, `tie` if the latest
    versions differ in value, and `superseded` otherwise.
    """
    duplicate_keys = (
        cells.groupBy(*CELL_KEY).count().filter(F.col("count") > 1).select(*CELL_KEY)
    )
    dates = F.struct("modified_date", "create_date")
    value_stats = (
        join_lookup(cells, materialize_if_large(duplicate_keys), CELL_KEY, "semi")
        .groupBy(*CELL_KEY, "fieldvalue")
        .agg(
            F.count("*").alias("saves"),
            F.min(dates).alias("first"),
            F.max(dates).alias("last"),
        )
    )
    # The min and max values at the latest timestamp differ if and only if there is a tie.
    modified_at = F.col("last.modified_date")
    age = timestamp_literal(datetime.max) - modified_at
    min_latest_value = F.min(F.struct(age.isNull(), age, "fieldvalue"))["fieldvalue"]
    max_latest_value = F.max(F.struct(modified_at, "fieldvalue"))["fieldvalue"]
    has_single_value = F.count("*") == 1
    kind = (
        F.when(has_single_value & (F.min("first") == F.max("last")), "repeat")
        .when(has_single_value, "resaved")
        .when(~min_latest_value.eqNullSafe(max_latest_value), "tie")
        .otherwise("superseded")
    )
    return value_stats.groupBy(*CELL_KEY).agg(
        F.sum("saves").alias("versions"),
        F.count("*").alias("distinct_values"),
        kind.alias("kind"),
    )


def pivot_latest_values(cells: DataFrame) -> DataFrame:
    """Pivot the latest field values to one row per workbook row, breaking ties by max value."""
    # Other fields only need a null check, so blank their values to avoid shuffling long notes.
    pruned_value = F.coalesce(
        get_field_value(*WIDE_COLUMNS.values()), F.when(F.isnotnull("fieldvalue"), "")
    )
    latest = F.max(F.struct("modified_date", pruned_value.alias("fieldvalue"))).alias(
        "latest"
    )
    latest_cells = cells.groupBy(*CELL_KEY).agg(latest).select(*CELL_KEY, "latest.*")
    return latest_cells.groupBy(*ROW_KEY).agg(
        *(
            F.max(get_field_value(field)).alias(name)
            for name, field in WIDE_COLUMNS.items()
        ),
        F.count("fieldvalue").alias("filled_fields"),
        F.max("modified_date").alias("last_modified"),
    )


def find_row_tag_collisions(cells: DataFrame) -> DataFrame:
    """Return workbook rows whose concatenated workbook and row ids collide with another row's."""
    row_tags = cells.select(*ROW_KEY).distinct().withColumn("tag", build_row_tag())
    # A tag is shared by fewer rows than it has digits, so the window partitions are tiny.
    with_counts = row_tags.withColumn(
        "sharers", F.count("*").over(Window.partitionBy("tag"))
    )
    return with_counts.filter(F.col("sharers") > 1)


def find_duplicate_names(cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Return the Name values that would be exported for more than one row in `workbooks`."""
    choices = cells.filter(is_in_fields(v.CHOICE_FIELD))
    last_modified = F.max("last_modified").alias("last_modified")
    return (
        join_lookup(choices, workbooks.select(WORKBOOK_ID), WORKBOOK_ID, "semi")
        .groupBy(F.expr(CHOICE_NAME_EXPR).alias("name"), *ROW_KEY)
        .agg(F.max("modified_date").alias("last_modified"))
        .groupBy("name", WORKBOOK_ID)
        .agg(F.count("*").alias("rows"), last_modified)
        .groupBy("name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("workbook_count"),
            last_modified,
        )
        .filter(F.col("row_count") > 1)
    )


def find_reporting_mismatches(cells: DataFrame, reporting: DataFrame) -> DataFrame:
    """Return workbook rows missing from either table, or whose sets of trimmed choices differ."""
    combined = union_all(
        cells.select(
            *ROW_KEY,
            get_field_value(v.CHOICE_FIELD).alias("choice"),
            F.lit(True).alias("is_cell"),
        ),
        reporting.dropna(subset=list(ROW_KEY)).select(
            *ROW_KEY, F.col("planning_choice").alias("choice")
        ),
    )
    choice_counts = combined.groupBy(*ROW_KEY, trimmed("choice").alias("choice")).agg(
        F.count("is_cell").alias("cells"),
        F.count_if(F.isnull("is_cell")).alias("reported"),
    )
    is_unmatched = F.isnotnull("choice") & (F.least("cells", "reported") == 0)
    mismatch_reason = (
        F.when(F.sum("reported") == 0, "missing_in_reporting")
        .when(F.sum("cells") == 0, "missing_in_cells")
        .when(F.bool_or(is_unmatched), "choice_differs")
    )
    reconciled = choice_counts.groupBy(*ROW_KEY).agg(
        mismatch_reason.alias("fault"),
        F.sum("cells").alias("cell_count"),
        F.sum("reported").alias("reporting_count"),
    )
    return reconciled.filter(F.isnotnull("fault"))
