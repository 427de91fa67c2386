"""Queries for the ledger of exported choices: inserts, deletes, maintenance and recovery."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from merchfeed.audits.ledger import reconcile_ledger
from merchfeed.operators import ledger
from merchfeed.operators.counted import explode_copies_distributed
from merchfeed.operators.records import with_delivery_columns
from merchfeed.plans import maintenance
from merchfeed.plans.adoption_plan import AdoptionPlan
from merchfeed.plans.loads import Loads
from merchfeed.plans.runs import LEDGER_TABLE, NOTICE_TABLE
from merchfeed.queries import RUN_TIME, new_state_dir, publish_and_read
from merchfeed.sources.schemas import STAGING_SCHEMA
from merchfeed.sources.tables import Tables
from merchfeed.sources.workspace import workspace


def ledger_add_initial(
    spark: SparkSession, input_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the ledger entries that a run adds for the choices in an initial load."""
    tables = Tables(spark, input_dir)
    choices = Loads.since_last_run(tables, run_time).choices
    return explode_copies_distributed(
        ledger.build_initial_entries(choices, tables.seasons),
        together="planning_choice",
    )


def delete_notices(
    spark: SparkSession, input_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish a delete notice for each exported choice that was removed or is no longer tracked."""
    tables = Tables(spark, input_dir)
    notices = ledger.build_delete_notices(
        ledger.find_stale_entries(tables.ledger, _get_active_choices(tables)), run_time
    )
    return publish_and_read(
        NOTICE_TABLE, with_delivery_columns(notices).select(*STAGING_SCHEMA.names)
    )


def prune_ledger(spark: SparkSession, input_dir: str) -> DataFrame:
    """Prune removed choices using the legacy rule and return the stored ledger."""
    return maintenance.run_ledger_pruning(spark, input_dir, new_state_dir(spark)).read(
        LEDGER_TABLE
    )


def ledger_after_run(
    spark: SparkSession, input_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the ledger after a legacy export appends the initial load and then prunes it."""
    with workspace(spark) as parent_dir:
        plan = AdoptionPlan(Loads.since_last_run(Tables(spark, input_dir), run_time))
        return publish_and_read(LEDGER_TABLE, plan.next_ledger, parent_dir)


def ledger_upsert(
    spark: SparkSession, input_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert the ledger and return the action taken for each choice: kept, inserted or deleted."""
    state = maintenance.run_ledger_upsert(
        spark, input_dir, new_state_dir(spark), run_time
    )
    return state.read(maintenance.ACTION_TABLE)


def ledger_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the ledger with the workbooks, flagging active entries that pruning would drop."""
    tables = Tables(spark, input_dir)
    return reconcile_ledger(tables.ledger, _get_active_choices(tables))


def ledger_rebuild(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store a ledger rebuilt from the workbooks and return when each choice became ready."""
    state = maintenance.run_ledger_rebuild(spark, input_dir, new_state_dir(spark))
    return state.read(maintenance.READINESS_TABLE)


def _get_active_choices(tables: Tables) -> DataFrame:
    return ledger.get_active_choices(tables.cells, tables.workbooks, tables.seasons)
