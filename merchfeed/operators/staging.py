"""Convert the cells of qualified rows to records and select which records to export.

Several steps identify a workbook row by its tag from `build_row_tag`. `exact` selects the tag
format, and `cell_tags` holds the tags of all cells so that skew detection runs only once.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchfeed.functions.cells import (
    ROW_KEY,
    WORKBOOK_ID,
    filled,
    is_in_fields,
    is_record_kind,
    build_row_tag,
)
from merchfeed.functions.times import timestamp_literal
from merchfeed.operators.counted import COPIES
from merchfeed.operators.joins import join_lookup, join_many, union_all
from merchfeed.operators.records import (
    DATE_COLUMNS,
    FLAG,
    RUN_TIME,
    to_records,
    build_content_columns,
    with_choice_context,
)
from merchfeed.operators.seasons import get_workbook_context
from merchfeed.operators.sizing import materialize_if_large
from merchfeed.vocabulary import ADDED, CHOICE, CHOICE_FIELD, NAME

TAG_RUN_KEY = ("tag", RUN_TIME)


def filter_changed_cells(
    cells: DataFrame, watermark: datetime, until: datetime | None = None
) -> DataFrame:
    """Return cells modified strictly after `watermark` and, if given, at or before `until`."""
    changed_cells = cells.filter(F.col("modified_date") > timestamp_literal(watermark))
    return (
        changed_cells.filter(F.col("modified_date") <= timestamp_literal(until))
        if until
        else changed_cells
    )


def stage_cells(
    cells: DataFrame,
    rows: DataFrame,
    field_map: DataFrame,
    all_fields: Column | int = 0,
    style_fields: Column | int = 0,
) -> DataFrame:
    """Build one record for each cell of `rows` and each export name mapped to its field.

    `all_fields` is the copy count for every field of a row, and `style_fields` is the number of
    additional copies of its style-level fields. Both are expressions evaluated on `rows`.
    """
    row_copies = rows.select(
        *ROW_KEY,
        F.lit(all_fields).alias("in_full"),
        F.lit(style_fields).alias("as_style"),
    ).filter("in_full > 0 OR as_style > 0")
    mapped_cells = join_lookup(cells, field_map, "fields_id")
    staged_cells = join_lookup(
        mapped_cells, materialize_if_large(row_copies), ROW_KEY, like=cells
    )
    return to_records(
        staged_cells, "in_full + if(style_level = 'Y', as_style, 0)"
    ).filter(f"{COPIES} > 0")


def stage_choice_cells(cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Build a choice record for every planning choice cell in `workbooks`, adopted or not."""
    return with_choice_context(
        _to_choice_records(cells.filter(is_in_fields(CHOICE_FIELD))), workbooks
    )


def find_records_without_choice(
    records: DataFrame, exact: bool = False, cell_tags: DataFrame | None = None
) -> DataFrame:
    """Return records whose row tag has no non-null planning choice in the same run."""
    choice_records = records.filter(is_record_kind(CHOICE) & F.isnotnull("fieldvalue"))
    return _join_by_tag(
        records, _select_tag_keys(choice_records, exact), exact, "anti", cell_tags
    )


def backfill_choices(
    delta_records: DataFrame,
    cells: DataFrame,
    exact: bool = False,
    cell_tags: DataFrame | None = None,
) -> DataFrame:
    """Build choice records for changed rows whose choice itself did not change.

    The downstream system cannot apply a change without its choice. A row gets one record per
    combination of its choices and the distinct date pairs in its staged records.
    """
    row_dates = (
        find_records_without_choice(delta_records, exact, cell_tags)
        .select(*ROW_KEY, *DATE_COLUMNS, RUN_TIME)
        .distinct()
    )
    choices = (
        cells.filter(filled(CHOICE_FIELD)).select(*ROW_KEY, "fieldvalue").distinct()
    )
    return _to_choice_records(
        join_many(row_dates, choices, ROW_KEY, like=cells, lookup_like=cells)
    )


def provides_name() -> Column:
    """Return whether a record provides the Name that identifies its row downstream.

    Every choice record yields a Name, even with a null value. A field may also be mapped to Name.
    """
    return is_record_kind(CHOICE, NAME) & (
        is_record_kind(CHOICE) | F.isnotnull("fieldvalue")
    )


def filter_named_records(
    records: DataFrame, name_records: DataFrame, exact: bool = False
) -> DataFrame:
    """Return records that match `name_records` on row tag and run. Only these can be delivered."""
    return _join_by_tag(records, _select_tag_keys(name_records, exact), exact, "semi")


def filter_unnamed_records(records: DataFrame, exact: bool = False) -> DataFrame:
    """Return records whose row tag has no record matching `provides_name` in the same run."""
    return _join_by_tag(
        records, _select_tag_keys(records.filter(provides_name()), exact), exact, "anti"
    )


def get_added_rows(choices: DataFrame) -> DataFrame:
    """Return the row key and run time of each non-null choice record flagged as added."""
    return choices.filter((F.col(FLAG) == ADDED) & F.isnotnull("fieldvalue")).select(
        *ROW_KEY, RUN_TIME
    )


def find_rows_sharing_tag(
    rows: DataFrame, workbook_ids: DataFrame, exact: bool = False
) -> DataFrame:
    """Return the distinct row keys in the given workbooks that share a tag with any of `rows`.

    Each tag is split at every position that yields two valid IDs. A large table can then be joined
    on its ID columns, which is several times cheaper than building a tag for each of its rows.
    """
    if exact:
        return rows.distinct()
    tags = rows.withColumn("tag", build_row_tag()).drop(*ROW_KEY).distinct()
    split_exprs = (
        "try_cast(left(tag, cut) AS BIGINT)",
        "try_cast(substr(tag, cut + 1) AS BIGINT)",
    )
    candidate_keys = (
        tags.withColumn("cut", F.expr("explode(sequence(1, length(tag) - 1))"))
        .withColumns(dict(zip(ROW_KEY, map(F.expr, split_exprs))))
        .filter(build_row_tag() == F.col("tag"))
        .select(*rows.columns)
    )
    return join_lookup(candidate_keys, workbook_ids, WORKBOOK_ID, "semi")


def restage_rows(
    added_rows: DataFrame,
    cells: DataFrame,
    workbooks: DataFrame,
    field_map: DataFrame,
    exact: bool = False,
) -> DataFrame:
    """Restage all non-null fields except the choice, regardless of age, for the tags of `added_rows`.

    Planners often fill in a row long before adopting it, so its delta alone would be incomplete.
    """
    row_keys = materialize_if_large(
        find_rows_sharing_tag(added_rows, get_workbook_context(workbooks), exact)
    )
    non_choice_fields = field_map.filter(~is_record_kind(CHOICE))
    mapped_cells = join_lookup(
        cells.filter(F.isnotnull("fieldvalue")),
        non_choice_fields,
        "fields_id",
        like=cells,
    )
    return to_records(join_lookup(mapped_cells, row_keys, ROW_KEY, like=cells))


def with_superseded_flag(
    records: DataFrame,
    name_records: DataFrame,
    added_rows: DataFrame,
    exact: bool,
    cell_tags: DataFrame,
) -> DataFrame:
    """Filter to named records and flag those `superseded` by `restage_rows`, in a single join.

    An added row's records are all superseded, except its choice, its Name and any with a null
    export name.
    """
    tag_keys = union_all(
        _select_tag_keys(name_records, exact),
        _select_tag_keys(added_rows, exact).withColumn("added", F.lit(True)),
    )
    added_flags = tag_keys.groupBy(*TAG_RUN_KEY).agg(F.bool_or("added").alias("added"))
    is_superseded = (F.col("added") & ~is_record_kind(CHOICE, NAME)).eqNullSafe(True)
    joined = _join_by_tag(records, added_flags, exact, "inner", cell_tags)
    return joined.withColumn("superseded", is_superseded).drop("added")


def _to_choice_records(cells: DataFrame) -> DataFrame:
    return to_records(
        cells.withColumns(build_content_columns(CHOICE, F.col("fieldvalue")))
    )


def _select_tag_keys(records: DataFrame, exact: bool) -> DataFrame:
    return records.select(build_row_tag(exact).alias("tag"), RUN_TIME)


def _join_by_tag(
    records: DataFrame,
    lookup: DataFrame,
    exact: bool,
    how: str,
    cell_tags: DataFrame | None = None,
) -> DataFrame:
    tagged = records.withColumn("tag", build_row_tag(exact))
    return join_lookup(tagged, lookup, TAG_RUN_KEY, how, like=cell_tags).drop("tag")
