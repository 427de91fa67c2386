"""Replay the nightly adoption export runs missed during an outage."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchfeed.functions.times import (
    SECONDS_PER_DAY,
    integer_divide,
    seconds_between,
    timestamp_literal,
)
from merchfeed.operators.records import RUN_TIME, with_run_time
from merchfeed.operators.run_log import read_watermark
from merchfeed.operators.staging import filter_changed_cells
from merchfeed.plans.adoption_export import (
    INPUTS,
    write_reporting_snapshot,
    write_results,
)
from merchfeed.plans.adoption_plan import AdoptionPlan
from merchfeed.plans.loads import Loads
from merchfeed.plans.rules import CORRECTED
from merchfeed.plans.runs import PendingRun, with_stored_state
from merchfeed.sources.state import State
from merchfeed.sources.tables import Source, Tables
from merchfeed.vocabulary import ADOPTION_JOB

DAY = timedelta(days=1)


def get_missed_run_times(watermark: datetime, until: datetime) -> list[datetime]:
    """Return the daily run times after `watermark` in ascending order, ending at `until`."""
    num_runs = -((watermark - until) // DAY)
    return [until - days_back * DAY for days_back in reversed(range(num_runs))]


def run_catch_up(
    spark: SparkSession, source: Source, state_dir: str, until: datetime
) -> State:
    """Replay the missed nightly runs through `until`, using the corrected rules.

    The archive, ledger, seasons and run log match the result of executing each run in order.
    `staging` holds all replayed runs, and the next extract delivers each one separately.

    Only the first run can load a season or detect a removed choice. Later runs depend on earlier
    ones only for ledger membership, which is derived from the run that first staged each choice.
    Any outage therefore takes at most two passes over the sources: one for the first run and one
    for all remaining runs. Nothing is published between the passes.
    """
    source_tables = Tables(spark, source)
    state = State(spark, state_dir)
    source_tables.check(*INPUTS)
    watermark = read_watermark(
        with_stored_state(source_tables, state).run_log, ADOPTION_JOB
    )
    run_times = get_missed_run_times(watermark, until)
    if not run_times:
        return state

    source_tables = write_reporting_snapshot(source_tables, state)
    first_run_time = run_times[0]
    record_counts = dict.fromkeys(run_times, 0)
    tables = with_stored_state(source_tables, state)
    changed_cells = with_run_time(
        filter_changed_cells(tables.cells, watermark, first_run_time), first_run_time
    )
    record_counts |= write_results(
        AdoptionPlan(Loads(tables, changed_cells, first_run_time, CORRECTED)), state
    )
    if first_run_time < until:
        tables = with_stored_state(source_tables, state)
        changed_cells = _assign_nightly_run_time(
            filter_changed_cells(tables.cells, first_run_time, until), until
        )
        plan = AdoptionPlan(
            Loads(tables, changed_cells, until, CORRECTED), several_runs=True
        )
        record_counts |= write_results(plan, state, extend=True)
    return PendingRun(ADOPTION_JOB, tables, state, record_counts).finish()


def _assign_nightly_run_time(cells: DataFrame, last_run_time: datetime) -> DataFrame:
    """Assign each cell to the earliest nightly run at or after its `modified_date`."""
    age_seconds = seconds_between(
        F.col("modified_date"), timestamp_literal(last_run_time)
    )
    days_back = F.make_dt_interval(
        days=integer_divide(age_seconds, SECONDS_PER_DAY).cast("int")
    )
    return cells.withColumn(RUN_TIME, timestamp_literal(last_run_time) - days_back)
