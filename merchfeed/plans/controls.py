"""Operational controls: request season reloads, rewind watermarks and publish catalog views."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from merchfeed.operators.run_log import read_watermark, append_runs
from merchfeed.operators.seasons import mark_for_reload
from merchfeed.plans import runs
from merchfeed.sources.state import State
from merchfeed.sources.tables import Source, Tables

# Maps catalog view names to their state tables.
VIEWS = {
    "adoption_staging": runs.STAGING_TABLE,
    "marketplace_articles": runs.ARTICLE_TABLE,
    "adoption_archive": runs.ARCHIVE_TABLE,
    "current_ledger": runs.LEDGER_TABLE,
    "current_seasons": runs.SEASON_TABLE,
    "current_run_log": runs.RUN_LOG_TABLE,
    "reporting_snapshot": runs.SNAPSHOT_TABLE,
}


def request_reload(
    spark: SparkSession,
    source: Source,
    state_dir: str,
    seasons: Collection[int] | Column,
) -> State:
    """Mark tracked seasons for a full reload (initial load) in the next adoption export.

    `seasons` is a collection of season IDs or a predicate on the seasons table. This call is
    idempotent, exports nothing and leaves the ledger unchanged.
    """
    state = State(spark, state_dir)
    current_seasons = runs.with_stored_state(Tables(spark, source), state).seasons
    predicate = (
        seasons if isinstance(seasons, Column) else F.col("id").isin(list(seasons))
    )
    state.replace(runs.SEASON_TABLE, mark_for_reload(current_seasons, predicate))
    state.publish()
    return state


def rewind(
    spark: SparkSession, source: Source, state_dir: str, job: str, to: datetime
) -> State:
    """Rewind a job's watermark so that its next run exports all changes after `to`.

    Logs a zero-record run at that time. Existing log rows and other tables are unchanged.
    """
    state = State(spark, state_dir)
    run_log = runs.with_stored_state(Tables(spark, source), state).run_log
    if to > (watermark := read_watermark(run_log, job)):
        raise ValueError(
            f"{to} lies after the watermark {watermark}; changes would be skipped"
        )
    state.replace(runs.RUN_LOG_TABLE, append_runs(run_log, job, {to: 0}))
    # Clear the completion marker so the last run can be repeated with the same run time.
    state.marks.pop(job, None)
    state.publish()
    return state


def publish_views(spark: SparkSession, state_dir: str, database: str) -> State:
    """Point the `VIEWS` in an existing database at the latest published version of their tables.

    Each view is replaced atomically and stays pinned to that version until the next call.
    """
    state = State(spark, state_dir)
    for view, table in VIEWS.items():
        if table in state:
            spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{view} AS {state.as_sql(table)}"
            )
    return state
