"""Intermediate tables in the cluster's shared folder.

Results reused by several steps are materialized there as Parquet. This truncates their lineage,
protects against executor loss and gives downstream joins accurate size statistics.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from merchfeed.sources.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_active_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    base_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder shared by the cluster"
            )
        base_dir = _get_local_temp_dir().name
    return f"{base_dir.rstrip('/')}/merchfeed"


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    """Return a per-process temporary directory that is deleted when the process exits."""
    return TemporaryDirectory(prefix="merchfeed-", ignore_cleanup_errors=True)


def get_working_folder(spark: SparkSession) -> str:
    """Return the active workspace path, falling back to the shared folder."""
    return _active_workspace.get() or get_shared_folder(spark)


def new_folder_path(
    spark: SparkSession, prefix: str, parent_dir: str | None = None
) -> str:
    """Return a unique path under `parent_dir`, which defaults to `get_working_folder(spark)`."""
    return f"{parent_dir or get_working_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Store a job's intermediate tables in a temporary folder that is deleted on exit.

    Yields the parent folder, for results that must outlive the job.
    """
    parent_dir = get_working_folder(spark)
    work_dir = ManagedFolder(spark, parent_dir, "work")
    token = _active_workspace.set(work_dir.path)
    try:
        yield parent_dir
    finally:
        _active_workspace.reset(token)
        work_dir.remove()


def materialize(df: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Eagerly write `df` to shared storage and return a DataFrame backed by the written files."""
    path = new_folder_path(df.sparkSession, "table", parent_dir)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
