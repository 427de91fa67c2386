"""End-to-end adoption export queries: single runs, consecutive runs and restarts."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchfeed.functions.cells import ROW_KEY, WORKBOOK_ID
from merchfeed.functions.times import timestamp_literal
from merchfeed.operators import delivery
from merchfeed.operators.counted import COPIES, count_copies, explode_copies_distributed
from merchfeed.operators.enrichment import build_flag_records
from merchfeed.operators.joins import union_all
from merchfeed.operators.records import CONTENT_COLUMNS, DATE_COLUMNS
from merchfeed.operators.run_log import find_new_runs
from merchfeed.plans import controls, runs
from merchfeed.plans.adoption_export import (
    write_reporting_snapshot,
    prepare_adoption_export,
    run_adoption_export,
)
from merchfeed.plans.adoption_plan import AdoptionPlan
from merchfeed.plans.catch_up import run_catch_up
from merchfeed.plans.handover import export_with_control_totals
from merchfeed.plans.loads import Loads
from merchfeed.plans.nightly import JOBS, run_nightly
from merchfeed.plans.rules import CORRECTED
from merchfeed.plans.season_load import REPORT_TABLE, run_season_load
from merchfeed.queries import (
    EARLIER_RUN_TIME,
    RUN_TIME,
    new_state_dir,
    publish_and_read,
    reopen_state,
)
from merchfeed.sources.files import qualify_path
from merchfeed.sources.schemas import STAGING_SCHEMA
from merchfeed.sources.state import State
from merchfeed.sources.tables import Tables, database_source, table_path
from merchfeed.sources.workspace import materialize, new_folder_path

TWO_RUNS = (EARLIER_RUN_TIME, RUN_TIME)


def adoption_staging_run(
    spark: SparkSession, input_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the adoption export with the legacy rules and return its staging table."""
    return _read_staging(
        run_adoption_export(spark, input_dir, new_state_dir(spark), run_time)
    )


def adoption_staging_corrected(
    spark: SparkSession, input_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the adoption export with the corrected rules and return its staging table.

    These rules bound the change window, match rows exactly, emit deletions and deduplicate.
    """
    state = run_adoption_export(
        spark, input_dir, new_state_dir(spark), run_time, CORRECTED
    )
    return _read_staging(state)


def adoption_second_run(
    spark: SparkSession, input_dir: str, run_times: tuple[datetime, datetime] = TWO_RUNS
) -> DataFrame:
    """Return the staging table of a second run that starts from the first run's state."""
    return _read_staging(_run_twice(spark, input_dir, run_times))


def archive_run_diff(
    spark: SparkSession, input_dir: str, run_times: tuple[datetime, datetime] = TWO_RUNS
) -> DataFrame:
    """Diff the archives of two consecutive runs to show records sent once, resent or changed."""
    state = _run_twice(spark, input_dir, run_times)
    loads = union_all(
        *(runs.read_archived_run(state, run_time) for run_time in run_times)
    )
    return delivery.compare_loads(loads, *run_times)


def archive_value_history(
    spark: SparkSession, input_dir: str, until: datetime = RUN_TIME
) -> DataFrame:
    """Build each field's exported value history, with validity ranges, from a catch-up archive."""
    state = reopen_state(run_catch_up(spark, input_dir, new_state_dir(spark), until))
    if runs.ARCHIVE_TABLE in state:
        archive = state.read(runs.ARCHIVE_TABLE)
    else:
        archive = spark.createDataFrame([], STAGING_SCHEMA).withColumn(
            "backup_date", timestamp_literal(until)
        )
    return publish_and_read("value_history", delivery.build_value_history(archive))


def season_reload(
    spark: SparkSession,
    input_dir: str,
    run_times: tuple[datetime, datetime] = TWO_RUNS,
    season_name: str = "FALL",
) -> DataFrame:
    """Return a second run's staging table after requesting a reload of `season_name` seasons."""
    state_dir = new_state_dir(spark)
    run_adoption_export(spark, input_dir, state_dir, run_times[0])
    controls.request_reload(spark, input_dir, state_dir, F.col("name") == season_name)
    return _read_staging(run_adoption_export(spark, input_dir, state_dir, run_times[1]))


def watermark_rewind(
    spark: SparkSession,
    input_dir: str,
    run_times: tuple[datetime, datetime] = TWO_RUNS,
    back_to: datetime = datetime(2024, 5, 1),
) -> DataFrame:
    """Run both exports, rewind their watermarks and rerun them. Return one row per logged step."""
    state_dir = new_state_dir(spark)
    run_nightly(spark, input_dir, state_dir, run_times[0])
    for job in JOBS:
        controls.rewind(spark, input_dir, state_dir, job, back_to)
    state = run_nightly(spark, input_dir, state_dir, run_times[1])
    new_runs = find_new_runs(
        Tables(spark, input_dir).run_log, state.read(runs.RUN_LOG_TABLE)
    )
    step = F.row_number().over(Window.partitionBy("job").orderBy("id")).alias("step")
    watermark = F.col("watermark").alias("previous_watermark")
    return new_runs.select("job", step, watermark, "runtime", "records")


def named_table_exports(
    spark: SparkSession, input_dir: str, run_times: tuple[datetime, datetime] = TWO_RUNS
) -> DataFrame:
    """Run both exports twice against catalog tables and count each view's rows after each run."""
    state_dir, counts = new_state_dir(spark), []
    with _temporary_database(spark, input_dir) as database:
        for run_time in run_times:
            run_nightly(
                spark, database_source(database), state_dir, run_time, views_in=database
            )
            view_counts = (
                _count_rows(spark.table(f"{database}.{view}"), view)
                for view in controls.VIEWS
            )
            run_counts = union_all(*view_counts).select(
                timestamp_literal(run_time).alias("runtime"), "*"
            )
            counts.append(materialize(run_counts))
    return union_all(*counts)


def adoption_run_restart(
    spark: SparkSession, input_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Simulate a restart: abort a run before it is logged, retry it and count rows per workbook."""
    state_dir = new_state_dir(spark)
    prepare_adoption_export(Tables(spark, input_dir), State(spark, state_dir), run_time)
    state = reopen_state(run_adoption_export(spark, input_dir, state_dir, run_time))
    tables_by_metric = {
        "staged": runs.STAGING_TABLE,
        "archived": runs.ARCHIVE_TABLE,
        "ledger_entries": runs.LEDGER_TABLE,
    }
    metric_dfs = (
        state.read(table).select(WORKBOOK_ID, F.lit(1).alias(metric))
        for metric, table in tables_by_metric.items()
    )
    return (
        union_all(*metric_dfs)
        .groupBy(WORKBOOK_ID)
        .agg(*(F.count(metric).alias(metric) for metric in tables_by_metric))
    )


def adoption_catch_up(
    spark: SparkSession, input_dir: str, until: datetime = RUN_TIME
) -> DataFrame:
    """Replay nightly runs since the watermark; summarize each run's window and output in a row."""
    state = reopen_state(run_catch_up(spark, input_dir, new_state_dir(spark), until))
    source_tables = Tables(spark, input_dir)
    new_runs = find_new_runs(
        source_tables.run_log, runs.with_stored_state(source_tables, state).run_log
    )
    staged = state.read(runs.STAGING_TABLE) if runs.STAGING_TABLE in state else None
    return delivery.summarize_runs(new_runs, staged)


def nightly_exports(
    spark: SparkSession, input_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run both exports and return their run log entries."""
    state = reopen_state(run_nightly(spark, input_dir, new_state_dir(spark), run_time))
    new_runs = find_new_runs(
        Tables(spark, input_dir).run_log, state.read(runs.RUN_LOG_TABLE)
    )
    watermark = F.col("watermark").alias("previous_watermark")
    return new_runs.select("job", "id", watermark, "runtime", "records", "log_rows")


def season_initial_load(
    spark: SparkSession, input_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load newly tracked seasons and return the load counts and updated load flag per season."""
    state = run_season_load(spark, input_dir, new_state_dir(spark), run_time)
    return reopen_state(state).read(REPORT_TABLE)


def snapshot_reporting(spark: SparkSession, input_dir: str) -> DataFrame:
    """Snapshot the reporting view, refresh the snapshot and read it back."""
    state = State(spark, new_state_dir(spark))
    for _ in ("first copy", "refresh"):
        write_reporting_snapshot(Tables(spark, input_dir), state)
        state.publish()
    return reopen_state(state).read(runs.SNAPSHOT_TABLE)


def change_flag_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the records that flag each staged choice as new or added for the target system."""
    plan = AdoptionPlan(Loads.since_last_run(Tables(spark, input_dir), RUN_TIME))
    return explode_copies_distributed(
        build_flag_records(plan.flagged_choices).select(
            *ROW_KEY, *CONTENT_COLUMNS, *DATE_COLUMNS, COPIES
        )
    )


def staging_recordsets(
    spark: SparkSession, input_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Aggregate a run's records into one upsert payload per workbook row."""
    plan = AdoptionPlan(Loads.since_last_run(Tables(spark, input_dir), run_time))
    return delivery.build_upsert_payloads(plan.records)


def staging_extract_files(
    spark: SparkSession, input_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write a run's staging table as CSV, read it back and return its control totals."""
    staging = adoption_staging_run(spark, input_dir, run_time)
    return export_with_control_totals(staging, new_folder_path(spark, "extract")).drop(
        "checksum"
    )


@contextmanager
def _temporary_database(spark: SparkSession, input_dir: str) -> Iterator[str]:
    """Yield a temporary database of external tables over `input_dir`, with reporting as a view."""
    database = f"merchfeed_{uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION '{new_folder_path(spark, 'database')}'"
    )
    try:
        for table, qualified_name in database_source(database).items():
            path = table_path(input_dir, table)
            if table == "mat_reporting":
                spark.sql(
                    f"CREATE VIEW {qualified_name} AS SELECT * FROM parquet.`{path}`"
                )
            else:
                spark.catalog.createTable(
                    qualified_name, qualify_path(spark, path), "parquet"
                )
        yield database
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def _count_rows(df: DataFrame, name: str) -> DataFrame:
    return count_copies(df, *df.columns).agg(
        F.lit(name).alias("table_name"),
        F.zeroifnull(F.sum(COPIES)).alias("row_count"),
        F.count("*").alias("distinct_rows"),
    )


def _run_twice(
    spark: SparkSession, input_dir: str, run_times: tuple[datetime, datetime]
) -> State:
    state_dir = new_state_dir(spark)
    for run_time in run_times:
        run_adoption_export(spark, input_dir, state_dir, run_time)
    return State(spark, state_dir)


def _read_staging(state: State) -> DataFrame:
    return reopen_state(state).read(runs.STAGING_TABLE).select(*STAGING_SCHEMA.names)
