"""Read and append to the run log, which also stores each job's watermark."""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchfeed.session import create_small_dataframe

logger = logging.getLogger(__name__)


class MissingWatermarkError(LookupError):
    """Raised when the run log has no row for a job, so changes cannot be detected."""


def read_watermark(run_log: DataFrame, job: str) -> datetime:
    """Return the runtime of the job's log row with the highest ID.

    This may not be the latest runtime: a watermark is rolled back by logging an earlier time.
    """
    last_run = run_log.filter(F.col("job") == job).orderBy(F.desc("id")).first()
    if last_run is None:
        raise MissingWatermarkError(f"the run log has no row for job {job!r}")
    logger.info("the watermark of job %s is %s", job, last_run.runtime)
    return last_run.runtime


def append_runs(
    run_log: DataFrame, job: str, record_counts: Mapping[datetime, int]
) -> DataFrame:
    """Return the run log with a row appended per run time in `record_counts`, in time order."""
    last_run = run_log.select("id").orderBy(F.desc("id")).first()
    numbered_runs = enumerate(
        sorted(record_counts), start=last_run.id + 1 if last_run else 1
    )
    entries = [
        (run_id, job, run_time, record_counts[run_time])
        for run_id, run_time in numbered_runs
    ]
    schema = "id bigint, job string, runtime timestamp_ntz, records bigint"
    return run_log.unionByName(
        create_small_dataframe(run_log.sparkSession, schema, entries)
    )


def find_new_runs(previous_log: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return the run log rows that are missing from the `previous_log` snapshot.

    Each includes its run's starting `watermark` and `log_rows`, the job's running row count.
    """
    # Partitions stay small: a job's log has one row per run, regardless of data volume.
    job_window = Window.partitionBy("job").orderBy("id")
    history = run_log.withColumns(
        {
            "watermark": F.lag("runtime").over(job_window),
            "log_rows": F.count("*").over(job_window),
        }
    )
    return history.join(previous_log.select("id"), "id", "anti")
