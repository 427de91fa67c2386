"""Queries for each condition that qualifies workbook rows for the adoption export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchfeed.functions.cells import ROW_KEY, WORKBOOK_ID, filled
from merchfeed.operators import qualification
from merchfeed.operators.counted import COPIES, explode_copies_distributed
from merchfeed.operators.joins import join_lookup
from merchfeed.operators.seasons import (
    DELTA,
    INITIAL,
    get_tracked_seasons,
    get_tracked_workbooks,
)
from merchfeed.plans.loads import (
    get_candidate_rows,
    get_color_checked_rows,
    with_master_color_check,
)
from merchfeed.sources.tables import Tables
from merchfeed.vocabulary import GENERIC_FIELD


def rows_with_generic(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the generic numbers entered in delta or initial seasons (the first adoption condition)."""
    tables = Tables(spark, input_dir)
    workbooks = get_tracked_workbooks(tables.workbooks, tables.seasons, DELTA, INITIAL)
    generic_cells = join_lookup(
        tables.cells.filter(filled(GENERIC_FIELD)), workbooks, WORKBOOK_ID
    )
    return generic_cells.select(
        *ROW_KEY, "mode", F.col("fieldvalue").alias("generic_number")
    )


def stylecolor_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the style-color pairs of each tracked row with their matches in the master data."""
    tables = Tables(spark, input_dir)
    workbooks = get_tracked_workbooks(tables.workbooks, tables.seasons)
    pairs = qualification.get_style_color_pairs(
        tables.cells, workbooks, tables.stylecolors
    )
    rows = explode_copies_distributed(
        pairs.select(*ROW_KEY, *qualification.STYLE_COLOR_KEY, "matches", COPIES)
    )
    return rows.toDF(*ROW_KEY, *tables.stylecolors.columns, "matches")


def color_name_in_snapshot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the rows that have a color name in the reporting view for an initial season."""
    tables = Tables(spark, input_dir)
    seasons = get_tracked_seasons(tables.seasons, INITIAL)
    return (
        qualification.get_rows_with_color_name(tables.reporting, seasons)
        .dropna()
        .distinct()
    )


def adoption_channels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the tracked rows that are stamped as adopted, with their channels."""
    tables = Tables(spark, input_dir)
    workbooks = get_tracked_workbooks(tables.workbooks, tables.seasons)
    return qualification.get_channel_stamps(tables.cells, workbooks)


def qualified_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the adopted rows with their qualifying rule (`mode`) and number of copies."""
    stamped_rows = get_color_checked_rows(
        Tables(spark, input_dir), DELTA, INITIAL
    ).filter("stamped")
    copy_count = qualification.delta_copies() + qualification.initial_copies()
    return stamped_rows.select(*ROW_KEY, "mode", copy_count.alias(COPIES)).filter(
        F.col(COPIES) > 0
    )


def generic_without_color(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the generic numbers of initial-season rows that have no approved color."""
    tables = Tables(spark, input_dir)
    candidate_rows = with_master_color_check(
        get_candidate_rows(tables, INITIAL), tables
    )
    unapproved_keys = candidate_rows.filter(qualification.generic_copies() > 0).select(
        *ROW_KEY
    )
    generic_cells = join_lookup(
        tables.cells.filter(filled(GENERIC_FIELD)), unapproved_keys, ROW_KEY, "semi"
    )
    return generic_cells.select(*ROW_KEY, F.col("fieldvalue").alias("generic_number"))
