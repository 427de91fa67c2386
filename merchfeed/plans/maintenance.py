"""Maintenance jobs for the exports. Each job publishes its tables atomically."""

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from merchfeed.audits.cells import with_error_reason
from merchfeed.audits.ledger import rebuild_ledger
from merchfeed.operators import ledger
from merchfeed.operators.seasons import get_tracked_workbooks
from merchfeed.operators.sizing import materialize_if_large
from merchfeed.plans.loads import Loads
from merchfeed.plans.runs import LEDGER_TABLE, with_stored_state
from merchfeed.sources.state import State
from merchfeed.sources.tables import Source, Tables
from merchfeed.sources.workspace import workspace

ACCEPTED_TABLE = "accepted_cells"
QUARANTINE_TABLE = "quarantined_cells"
ACTION_TABLE = "ledger_actions"
READINESS_TABLE = "choice_readiness"


def run_cell_validation(
    spark: SparkSession, source: Source, state_dir: str, now: datetime
) -> State:
    """Write valid cells to `accepted_cells` and invalid ones, with a reason, to `quarantined_cells`."""
    tables = Tables(spark, source)
    state = State(spark, state_dir)
    tables.check("mat_cells", "workbooks", "seasons")
    with workspace(spark):
        checked_cells = with_error_reason(
            tables.cells, tables.workbooks, tables.seasons, now
        )
        state.replace_split(
            checked_cells,
            F.when(F.isnull("reason"), ACCEPTED_TABLE).otherwise(QUARANTINE_TABLE),
            {
                ACCEPTED_TABLE: tables.cells.columns,
                QUARANTINE_TABLE: checked_cells.columns,
            },
        )
    state.publish()
    return state


def run_ledger_pruning(spark: SparkSession, source: Source, state_dir: str) -> State:
    """Remove stale ledger entries using the legacy rule."""
    tables, state = _open(spark, source, state_dir)
    with workspace(spark):
        active_choices = ledger.get_active_choices(
            tables.cells, tables.workbooks, tables.seasons
        )
        stale_entries = materialize_if_large(
            ledger.find_stale_entries(tables.ledger, active_choices)
        )
        state.replace(
            LEDGER_TABLE, ledger.prune_stale_entries(tables.ledger, stale_entries)
        )
    state.publish()
    return state


def run_ledger_upsert(
    spark: SparkSession, source: Source, state_dir: str, run_time: datetime
) -> State:
    """Merge choices into the ledger, recording kept, inserted and deleted ones in `ledger_actions`."""
    tables, state = _open(spark, source, state_dir)
    with workspace(spark):
        choices = Loads.since_last_run(tables, run_time).choices
        active_choices = ledger.get_active_choices(
            tables.cells, tables.workbooks, tables.seasons
        )
        actions = state.replace(
            ACTION_TABLE,
            ledger.compute_merge_actions(tables.ledger, choices, active_choices),
        )
    state.replace(
        LEDGER_TABLE,
        ledger.filter_by_action(actions, ledger.ACTION_KEPT, ledger.ACTION_INSERTED),
    )
    state.publish()
    return state


def run_ledger_rebuild(spark: SparkSession, source: Source, state_dir: str) -> State:
    """Rebuild a lost ledger from the workbooks and the run log.

    `choice_readiness` lists all adopted choices. Those not yet processed by any run are excluded
    from the ledger, so that the next run still exports them as new.
    """
    tables, state = _open(spark, source, state_dir)
    workbooks = get_tracked_workbooks(tables.workbooks, tables.seasons)
    readiness = state.replace(
        READINESS_TABLE, rebuild_ledger(tables.cells, workbooks, tables.run_log)
    )
    state.replace(
        LEDGER_TABLE,
        readiness.filter(F.isnotnull("date_created")).select(*ledger.LEDGER_COLUMNS),
    )
    state.publish()
    return state


def _open(spark: SparkSession, source: Source, state_dir: str) -> tuple[Tables, State]:
    state = State(spark, state_dir)
    return with_stored_state(Tables(spark, source), state), state
