"""Assign timestamps to the windows between a job's logged runs, without a range join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchfeed.functions.times import (
    SECONDS_PER_DAY,
    get_time_bucket,
    timestamp_literal,
)
from merchfeed.operators.joins import join_lookup, union_all

WINDOW_COLUMNS = ("window_start", "window_end")


def build_run_windows(run_log: DataFrame, job: str) -> DataFrame:
    """Build a window from each distinct runtime of the job to the next; the last is open-ended."""
    # Partitions stay small: a job's log has one row per run, regardless of data volume.
    job_window = Window.partitionBy("job").orderBy("runtime")
    runs = run_log.filter(F.col("job") == job).select("job", "runtime").distinct()
    return runs.select("runtime", F.lead("runtime").over(job_window)).toDF(
        *WINDOW_COLUMNS
    )


def with_run_window(
    df: DataFrame, timestamp_col: str, run_log: DataFrame, job: str
) -> DataFrame:
    """Add the job's last runtime before `timestamp_col` and its first runtime at or after it.

    A bound is null if no such run exists. Windows are exploded by day, so each row is compared
    only with the few windows that overlap its day. Rows with a null timestamp are dropped.
    """
    event_time, (start, end) = F.col(timestamp_col), map(F.col, WINDOW_COLUMNS)
    df = df.filter(event_time.isNotNull())
    min_run_time, max_run_time = (
        run_log.filter(F.col("job") == job)
        .agg(F.min("runtime"), F.max("runtime"))
        .first()
    )
    if min_run_time is None:
        return df.withColumns(dict.fromkeys(WINDOW_COLUMNS, timestamp_literal(None)))

    initial_window = df.sparkSession.range(1).select(
        timestamp_literal(min_run_time).alias("window_end")
    )
    days = F.sequence(
        get_time_bucket(F.coalesce(start, end), SECONDS_PER_DAY),
        get_time_bucket(F.coalesce(end, start), SECONDS_PER_DAY),
    )
    windows_by_day = union_all(
        build_run_windows(run_log, job), initial_window
    ).withColumn("_day", F.explode(days))
    clamped_time = F.least(
        F.greatest(event_time, timestamp_literal(min_run_time)),
        timestamp_literal(max_run_time),
    )
    bucketed = df.withColumn("_day", get_time_bucket(clamped_time, SECONDS_PER_DAY))
    in_window = (start.isNull() | (start < event_time)) & (
        end.isNull() | (event_time <= end)
    )
    return join_lookup(bucketed, windows_by_day, "_day").filter(in_window).drop("_day")
