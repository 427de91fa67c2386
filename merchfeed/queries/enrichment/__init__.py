"""Queries that build enrichment records for every planning choice in a tracked season."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchfeed.functions.cells import ROW_KEY
from merchfeed.operators import enrichment, fiber
from merchfeed.operators.counted import COPIES, explode_copies_distributed
from merchfeed.operators.dates import UNPARSEABLE_OUTCOMES, rewrite_dates
from merchfeed.operators.joins import join_lookup
from merchfeed.operators.records import (
    CHOICE_CONTEXT_COLUMNS,
    CONTENT_COLUMNS,
    DATE_COLUMNS,
    with_run_time,
)
from merchfeed.operators.seasons import get_tracked_workbooks
from merchfeed.operators.sizing import materialize_if_large
from merchfeed.operators.staging import stage_choice_cells
from merchfeed.plans.runs import REJECT_TABLE
from merchfeed.queries import RUN_TIME, publish_and_read
from merchfeed.sources.tables import Tables
from merchfeed.sources.workspace import materialize

RECORD_COLUMNS = (*ROW_KEY, *CONTENT_COLUMNS, *DATE_COLUMNS)


def choice_to_article(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the representative article and candidate count for each planning choice."""
    tables = Tables(spark, input_dir)
    choices = _stage_choices(tables).select(
        *ROW_KEY, F.col("fieldvalue").alias("planning_choice")
    )
    articles = fiber.select_choice_articles(tables.articles)
    matched = join_lookup(choices.distinct(), articles, "planning_choice", like=choices)
    return matched.select(*ROW_KEY, *articles.columns)


def fiber_text_first(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one English fiber content text per article from the specification records."""
    return fiber.get_fiber_texts(Tables(spark, input_dir).master)


def stage_fiber(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the fiber content record for each planning choice."""
    tables = Tables(spark, input_dir)
    records = enrichment.build_fiber_records(
        _stage_choices(tables), tables.articles, tables.master
    )
    return records.select(*RECORD_COLUMNS)


def stage_style_descriptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up master style and generic descriptions in the reporting view by choice and season."""
    tables = Tables(spark, input_dir)
    records = enrichment.build_description_records(
        _stage_choices(tables), tables.reporting
    )
    return explode_copies_distributed(records.select(*RECORD_COLUMNS, COPIES))


def stage_unique_name(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the Name records that the target system uses to identify a choice in a workbook."""
    return enrichment.build_name_records(
        _stage_choices(Tables(spark, input_dir))
    ).select(*RECORD_COLUMNS)


def derived_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the context records for each choice's group, season, brand, workbook and row."""
    tables = Tables(spark, input_dir)
    return enrichment.build_context_records(
        _stage_choices(tables), tables.codes
    ).select(*RECORD_COLUMNS)


def reporting_lookups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up each choice's sharing status, category and colour name in the reporting view."""
    tables = Tables(spark, input_dir)
    return enrichment.build_lookup_records(
        _stage_choices(tables), tables.reporting
    ).select(*RECORD_COLUMNS)


def size_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each choice's size runs for four channels, with dates from its row's size profile."""
    tables = Tables(spark, input_dir)
    choices = materialize_if_large(_stage_choices(tables).drop(*CHOICE_CONTEXT_COLUMNS))
    records = enrichment.build_size_run_records(choices, tables.reporting, tables.cells)
    return explode_copies_distributed(records.select(*RECORD_COLUMNS, COPIES))


def normalize_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all exported values with dates normalized.

    Unparseable dates are also written to a reject table.
    """
    tables = Tables(spark, input_dir)
    mapped_cells = join_lookup(tables.cells, tables.field_map, "fields_id")
    normalized = rewrite_dates(mapped_cells, tables.field_map)
    columns = (*ROW_KEY, "sf_fieldname", "raw_value", "fieldvalue", "outcome")
    values = materialize(normalized.select(*columns))
    publish_and_read(
        REJECT_TABLE, values.filter(F.col("outcome").isin(*UNPARSEABLE_OUTCOMES))
    )
    return values


def _stage_choices(tables: Tables) -> DataFrame:
    workbooks = get_tracked_workbooks(tables.workbooks, tables.seasons)
    return stage_choice_cells(with_run_time(tables.cells, RUN_TIME), workbooks)
