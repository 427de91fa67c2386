"""Queries for the adoption export's loads and the steps that flag, reload and drop their rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchfeed.functions.cells import ROW_KEY, WORKBOOK_ID
from merchfeed.operators import qualification, staging
from merchfeed.operators.counted import COPIES, explode_copies_distributed, sum_copies
from merchfeed.operators.joins import join_lookup
from merchfeed.operators.records import (
    DATE_COLUMNS,
    FLAG,
    with_run_time,
    to_staging_rows,
)
from merchfeed.operators.seasons import DELTA, INITIAL, get_workbook_context
from merchfeed.plans import loads
from merchfeed.plans.adoption_plan import AdoptionPlan
from merchfeed.plans.runs import STAGING_TABLE
from merchfeed.plans.working_sets import subset_for_qualification
from merchfeed.queries import RUN_TIME, publish_and_read
from merchfeed.sources.schemas import STAGING_SCHEMA
from merchfeed.sources.tables import Tables
from merchfeed.sources.workspace import materialize, workspace

LOAD_COLUMNS = [name for name in STAGING_SCHEMA.names if name != FLAG]


def stage_delta(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage the cells changed since the last run for adopted rows in delta seasons."""
    delta, tables = _build_delta_load(Tables(spark, input_dir))
    return _to_load_rows(explode_copies_distributed(delta), tables)


def rows_without_choice(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find rows in the delta load that have no planning choice record and need a backfill."""
    delta, _ = _build_delta_load(Tables(spark, input_dir))
    return (
        staging.find_records_without_choice(materialize(delta))
        .select(*ROW_KEY)
        .distinct()
    )


def backfill_choice(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backfill planning choice records for changed rows whose choice did not change."""
    delta, tables = _build_delta_load(Tables(spark, input_dir))
    return _to_load_rows(
        staging.backfill_choices(materialize(delta), tables.cells), tables
    )


def stage_initial(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage all cells of adopted rows in seasons pending their initial load."""
    tables = Tables(spark, input_dir)
    rows = loads.with_reporting_color_check(
        loads.get_candidate_rows(tables, INITIAL), tables
    )
    cells = with_run_time(tables.cells, RUN_TIME)
    copies = qualification.initial_copies()
    records = staging.stage_cells(cells, rows, tables.field_map, all_fields=copies)
    return _to_load_rows(explode_copies_distributed(records), tables)


def stage_generics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage style-level cells of initial load rows with a generic number but no approved colour."""
    tables = Tables(spark, input_dir)
    rows = loads.with_master_color_check(
        loads.get_candidate_rows(tables, INITIAL), tables
    )
    cells = with_run_time(tables.cells, RUN_TIME)
    copies = qualification.generic_copies()
    style_field_map = tables.field_map.filter(F.col("style_level") == "Y")
    records = staging.stage_cells(cells, rows, style_field_map, style_fields=copies)
    return _to_load_rows(explode_copies_distributed(records), tables)


def stage_union(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the delta, backfill, initial and generics loads into the base staging table."""
    tables = Tables(spark, input_dir)
    with workspace(spark) as parent_dir:
        records = explode_copies_distributed(_build_plan(tables).loads.records)
        return publish_and_read(
            STAGING_TABLE, _to_load_rows(records, tables), parent_dir
        )


def classify_choices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish each staged planning choice with its change flag (new, added or none) and reason."""
    with workspace(spark) as parent_dir:
        flagged = _build_plan(Tables(spark, input_dir)).flagged_choices
        published = publish_and_read(
            "staged_choices", explode_copies_distributed(flagged), parent_dir
        )
    return published.select(*ROW_KEY, "fieldvalue", *DATE_COLUMNS, FLAG, "reason")


def drop_stale_fields_of_added(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the cell, fiber and description records superseded by reloading each added row."""
    stale = _build_plan(Tables(spark, input_dir)).row_content.filter("superseded")
    return sum_copies(stale, *ROW_KEY).withColumnRenamed(COPIES, "dropped")


def restage_added_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Restage all populated fields of rows flagged as added, regardless of modification date."""
    plan = _build_plan(Tables(spark, input_dir))
    tables = plan.loads.working_tables
    added_rows = staging.get_added_rows(plan.flagged_choices)
    records = staging.restage_rows(
        added_rows, tables.cells, tables.workbooks, tables.field_map
    )
    return _to_load_rows(records, tables)


def rows_without_name(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find staged rows dropped because they have no planning choice to derive a Name from."""
    tables = Tables(spark, input_dir)
    records = _build_plan(tables).loads.records
    dropped_counts = sum_copies(staging.filter_unnamed_records(records), *ROW_KEY)
    counts_with_season = join_lookup(
        dropped_counts,
        get_workbook_context(tables.workbooks),
        WORKBOOK_ID,
        like=records,
    )
    return counts_with_season.select(
        *ROW_KEY, "seasons_id", F.col(COPIES).alias("dropped")
    )


def _build_delta_load(tables: Tables) -> tuple[DataFrame, Tables]:
    """Return the delta load with copy counts, and the tables filtered to its rows."""
    changed_cells = loads.get_changes_since_last_run(tables, RUN_TIME)
    tables = subset_for_qualification(tables, changed_cells)
    rows = loads.with_master_color_check(
        loads.get_candidate_rows(tables, DELTA).filter("stamped"), tables
    )
    records = staging.stage_cells(
        changed_cells, rows, tables.field_map, qualification.delta_copies()
    )
    return records, tables


def _build_plan(tables: Tables) -> AdoptionPlan:
    return AdoptionPlan(loads.Loads.since_last_run(tables, RUN_TIME))


def _to_load_rows(records: DataFrame, tables: Tables) -> DataFrame:
    return to_staging_rows(records, tables.workbooks, like=tables.cells).selectExpr(
        *LOAD_COLUMNS
    )
