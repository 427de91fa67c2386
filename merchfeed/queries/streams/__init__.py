"""Replay the stored tables through each streaming job in micro-batches, with restarts in between."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from merchfeed.operators.sizing import estimate_task_count
from merchfeed.plans.runs import STAGING_TABLE
from merchfeed.queries import RUN_TIME, new_state_dir
from merchfeed.sources.state import State
from merchfeed.sources.tables import Tables
from merchfeed.streaming import adoption, articles, cells
from merchfeed.streaming.batches import StreamTarget
from merchfeed.streaming.replay import replay


def stream_adoption_staging(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all records staged by the streaming adoption export, with each batch's `run_time`."""
    start = partial(adoption.start_adoption_export, source=input_dir)
    return _run_replay(spark, input_dir, start, deliveries=2).read(STAGING_TABLE)


def stream_stage_delta(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the changed cells of adopted rows, each staged once on arrival."""
    start = partial(adoption.start_delta_staging, source=input_dir)
    return _run_replay(spark, input_dir, start).read(adoption.DELTA_TABLE)


def stream_choice_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the planning choices flagged as new or added as they are entered."""
    start = partial(adoption.start_choice_flags, source=input_dir)
    return _run_replay(spark, input_dir, start).read(adoption.ANNOUNCED_CHOICES.name)


def stream_cell_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the current version of every cell."""
    return _run_replay(spark, input_dir, cells.start_cell_upsert).read(
        cells.CURRENT_CELLS.name
    )


def stream_adoption_state(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return when each workbook row first had all the fields required for adoption."""
    return _run_replay(spark, input_dir, cells.start_row_states).read(
        cells.ROW_STATES.name
    )


def stream_edit_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the edit sessions of each workbook, which show when it became inactive."""
    return _run_replay(spark, input_dir, cells.start_edit_sessions).read(
        cells.EDIT_SESSIONS.name
    )


def stream_changed_articles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the changed marketplace articles from the article and characteristic feeds."""
    start = partial(articles.start_changed_articles, source=input_dir)
    state = _run_replay(spark, input_dir, start, feeds=("articles", "article_chars"))
    return state.read(articles.CHANGED_ARTICLES.name)


def _run_replay(
    spark: SparkSession,
    input_dir: str,
    start: Callable[..., StreamingQuery],
    feeds: tuple[str, ...] = ("mat_cells",),
    deliveries: int = 3,
) -> State:
    """Replay `feeds` with batch run times one minute apart and return the job's final state."""
    tables = Tables(spark, input_dir)
    run_times = (RUN_TIME + timedelta(minutes=minute) for minute in count())
    target = StreamTarget(
        new_state_dir(spark),
        clock=partial(next, run_times),
        partitions=max(estimate_task_count(tables.read(feed)) for feed in feeds),
    )
    replay(tables, feeds, partial(start, target=target), deliveries)
    return State(spark, target.state_dir)
