"""Adoption export: incrementally export planning workbook changes since the last run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchfeed.functions.cells import ROW_KEY
from merchfeed.operators.counted import explode_copies_distributed
from merchfeed.operators.dates import UNPARSEABLE_OUTCOMES
from merchfeed.operators.ledger import ACTION_INSERTED, filter_by_action
from merchfeed.operators.records import (
    CONTENT_COLUMNS,
    FLAG,
    STAGED_RECORD_COLUMNS,
    RUN_TIME,
    to_staging_rows,
    with_delivery_columns,
)
from merchfeed.operators.seasons import mark_loaded
from merchfeed.plans.adoption_plan import AdoptionPlan
from merchfeed.plans.loads import Loads, get_changes_since_last_run
from merchfeed.plans.rules import LEGACY, Rules
from merchfeed.plans.runs import (
    ARCHIVE_TABLE,
    LEDGER_TABLE,
    NOTICE_TABLE,
    REJECT_TABLE,
    SEASON_TABLE,
    SNAPSHOT_TABLE,
    STAGING_TABLE,
    PendingRun,
    amend_ledger,
    is_run_published,
    with_stored_state,
)
from merchfeed.session import run_concurrently
from merchfeed.sources.schemas import INPUT_SCHEMAS, STAGING_SCHEMA
from merchfeed.sources.state import State
from merchfeed.sources.tables import Source, Tables
from merchfeed.sources.workspace import workspace
from merchfeed.vocabulary import ADOPTION_JOB

INPUTS = tuple(name for name in INPUT_SCHEMAS if name != "article_chars")
# Column holding the raw input for a date-like staged value that failed to parse.
UNPARSED_DATE = "unread_date"


class DateParseError(ValueError):
    """Raised when a date-like value cannot be parsed and `strict_dates` is enabled."""


def run_adoption_export(
    spark: SparkSession,
    source: Source,
    state_dir: str,
    run_time: datetime,
    rules: Rules = LEGACY,
) -> State:
    """Run the export and return the published state.

    Overwrites `staging`, `delete_notices`, `date_rejects` and the reporting snapshot, appends to
    `archive`, updates the ledger and seasons, and writes the run log last. All writes are published
    atomically, so a failed run is safe to retry. Rerunning a completed run is a no-op.
    """
    state = State(spark, state_dir)
    if is_run_published(state, ADOPTION_JOB, run_time):
        return state
    return prepare_adoption_export(
        Tables(spark, source), state, run_time, rules
    ).finish()


def prepare_adoption_export(
    tables: Tables, state: State, run_time: datetime, rules: Rules = LEGACY
) -> PendingRun:
    """Write all output tables for inspection, without logging or publishing the run."""
    tables.check(*INPUTS)
    tables = with_stored_state(tables, state)
    changed_cells = get_changes_since_last_run(tables, run_time, rules.bounded_window)
    plan = AdoptionPlan(
        Loads(write_reporting_snapshot(tables, state), changed_cells, run_time, rules)
    )
    record_counts = write_results(plan, state)
    return PendingRun(ADOPTION_JOB, tables, state, {run_time: 0, **record_counts})


def write_reporting_snapshot(tables: Tables, state: State) -> Tables:
    """Snapshot the reporting view and return inputs that use it, so all lookups see one version."""
    return tables.replacing(
        mat_reporting=state.replace(SNAPSHOT_TABLE, tables.reporting)
    )


def write_results(
    plan: AdoptionPlan, state: State, extend: bool = False, whole_ledger: bool = True
) -> dict[datetime, int]:
    """Write the plan's outputs and return the staged record count for each non-empty run.

    If `extend` is set, append to staging, notices and rejects instead of overwriting them. Pass
    `whole_ledger=False` if the plan read only part of the ledger, to write only its ledger changes.
    """
    spark = state.spark
    write = state.append if extend else state.replace

    def write_ledger() -> None:
        if whole_ledger:
            state.replace(LEDGER_TABLE, plan.next_ledger)
        else:
            amend_ledger(
                state, filter_by_action(plan.ledger_actions, ACTION_INSERTED), plan.gone
            )

    with workspace(spark):
        records = plan.records
        record_counts, *_ = run_concurrently(
            spark,
            lambda: write_records(records, plan.loads, state, STAGING_TABLE, extend),
            lambda: write(
                NOTICE_TABLE,
                with_delivery_columns(plan.notices).select(*STAGING_SCHEMA.names),
            ),
            write_ledger,
            lambda: state.replace(SEASON_TABLE, mark_loaded(plan.loads.tables.seasons)),
        )
    state.compact_small_parts(NOTICE_TABLE)
    return record_counts


def write_records(
    records: DataFrame, loads: Loads, state: State, table: str, extend: bool
) -> dict[datetime, int]:
    """Write records to `table` and the archive, store date rejects, and return counts per run."""
    write = state.append if extend else state.replace
    staged = write(table, _build_staging_table(records, loads))
    rejects = staged.filter(F.isnotnull(UNPARSED_DATE))
    if loads.rules.strict_dates and (
        invalid_row := rejects.filter(F.isnotnull("fieldvalue")).first()
    ):
        raise DateParseError(f"not a date: {invalid_row}")
    archive_rows = staged.drop(FLAG, UNPARSED_DATE).withColumnRenamed(
        RUN_TIME, "backup_date"
    )
    record_counts, *_ = run_concurrently(
        state.spark,
        lambda: dict(staged.groupBy(RUN_TIME).count().collect()),
        lambda: state.append(ARCHIVE_TABLE, archive_rows),
        lambda: write(
            REJECT_TABLE,
            rejects.select(*ROW_KEY, *CONTENT_COLUMNS, UNPARSED_DATE, RUN_TIME),
        ),
    )
    for output_table in (table, ARCHIVE_TABLE, REJECT_TABLE):
        state.note_runs(output_table, record_counts or [loads.run_time])
        state.compact_small_parts(output_table)
    return record_counts


def _build_staging_table(records: DataFrame, loads: Loads) -> DataFrame:
    unparsed_date = F.when(
        F.col("outcome").isin(*UNPARSEABLE_OUTCOMES), F.col("raw_value")
    )
    if loads.rules.unique_records:
        export_records = records.groupBy(*STAGED_RECORD_COLUMNS, FLAG).agg(
            F.min(unparsed_date).alias(UNPARSED_DATE)
        )
    else:
        export_records = explode_copies_distributed(
            records.withColumn(UNPARSED_DATE, unparsed_date).drop(
                "raw_value", "outcome"
            )
        )
    rows = to_staging_rows(
        export_records, loads.tables.workbooks, like=loads.working_tables.cells
    )
    return rows.selectExpr(*STAGING_SCHEMA.names, RUN_TIME, UNPARSED_DATE)
