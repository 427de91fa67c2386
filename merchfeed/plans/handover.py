"""Export the staging table as extract files and validate them with control totals."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchfeed.functions.times import timestamp_literal
from merchfeed.operators.delivery import control_totals
from merchfeed.operators.records import RUN_TIME
from merchfeed.plans.runs import SEASON_LOAD_TABLE, STAGING_TABLE
from merchfeed.sources import files
from merchfeed.sources.extract import read_extract, write_extract
from merchfeed.sources.state import State
from merchfeed.sources.workspace import materialize, workspace


class ControlTotalError(RuntimeError):
    """Raised when an extract's control totals do not match those of its staging table."""


def extract_new_runs(spark: SparkSession, state_dir: str, outbox: str) -> list[str]:
    """Export each non-empty, unextracted run with control totals and return the new folders.

    Folders are published atomically, oldest first, and their names sort in that order. Progress is
    checkpointed separately from the main state's versions, so this can run concurrently with a
    streaming export.
    """
    state = State(spark, state_dir)
    checkpoint = State(spark, f"{state_dir}/extracts")
    tables = (table for table in (SEASON_LOAD_TABLE, STAGING_TABLE) if table in state)
    unextracted_runs = [
        (time, table)
        for table in tables
        for time in _find_unextracted_runs(state, checkpoint, table)
    ]
    folders = []
    for run_time, table in sorted(unextracted_runs):
        folders.append(
            f"{outbox}/{checkpoint.version + 1:08}-{run_time:%Y%m%dT%H%M%S}-{table}"
        )
        if not files.exists(spark, folders[-1]):
            temp_folder = files.ManagedFolder(spark, outbox, "_draft")
            records = state.read_runs(table, run_time, run_time)
            try:
                export_with_control_totals(
                    records.filter(F.col(RUN_TIME) == timestamp_literal(run_time)),
                    temp_folder.path,
                )
                files.move(spark, temp_folder.path, folders[-1])
            finally:
                temp_folder.remove()
        checkpoint.marks[table] = [state.replaced_in(table), run_time.isoformat()]
        checkpoint.publish()
    return folders


def _find_unextracted_runs(
    state: State, checkpoint: State, table: str
) -> list[datetime]:
    """Return the table's run times after the checkpoint, or all if it has since been overwritten."""
    version, last_extracted = checkpoint.marks.get(table, (None, None))
    watermark = (
        datetime.fromisoformat(last_extracted)
        if version == state.replaced_in(table)
        else datetime.min
    )
    run_times = (
        state.read_runs(table, watermark, datetime.max)
        .select(RUN_TIME)
        .distinct()
        .collect()
    )
    return [time for (time,) in run_times if time > watermark]


def export_with_control_totals(staging: DataFrame, folder: str) -> DataFrame:
    """Write `<folder>/records` as CSV, then write and return `<folder>/control_totals`.

    The totals are computed by reading the files back. They are written only if they match those
    of `staging`, so consumers can treat them as a completion marker.
    """
    spark = staging.sparkSession
    write_extract(staging, f"{folder}/records")
    with workspace(spark):
        extract_totals = materialize(
            control_totals(read_extract(spark, f"{folder}/records"))
        )
        match_counts = (
            extract_totals.union(control_totals(staging))
            .groupBy(*extract_totals.columns)
            .count()
        )
        if mismatch := match_counts.filter(F.col("count") != 2).first():
            raise ControlTotalError(
                f"segment {mismatch.segment_count} does not read back whole"
            )
        extract_totals.write.parquet(f"{folder}/control_totals")
    return spark.read.schema(extract_totals.schema).parquet(f"{folder}/control_totals")
