"""Run the initial load for newly tracked seasons, without a delta run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchfeed.functions.cells import WORKBOOK_ID, is_record_kind
from merchfeed.operators.counted import COPIES, explode_copies_distributed
from merchfeed.operators.joins import join_lookup
from merchfeed.operators.ledger import build_initial_entries
from merchfeed.operators.records import VANISHED, with_run_time
from merchfeed.operators.seasons import (
    SEASON_KEY,
    get_initial_season_names,
    mark_loaded,
    season_mode,
    get_workbook_context,
)
from merchfeed.plans import runs
from merchfeed.plans.adoption_export import (
    INPUTS,
    write_reporting_snapshot,
    write_records,
)
from merchfeed.plans.adoption_plan import AdoptionPlan
from merchfeed.plans.loads import Loads
from merchfeed.plans.rules import LEGACY, Rules
from merchfeed.sources.state import State
from merchfeed.sources.tables import Source, Tables
from merchfeed.sources.workspace import workspace
from merchfeed.vocabulary import CHOICE

JOB = "season_load"
REPORT_TABLE = "season_load_report"


def run_season_load(
    spark: SparkSession,
    source: Source,
    state_dir: str,
    run_time: datetime,
    rules: Rules = LEGACY,
) -> State:
    """Fully load the initial seasons, add their choices to the ledger and switch to delta mode.

    Records are finalized and archived as in a nightly run, then appended to `season_load` for the
    next extract to deliver. An undelivered `staging` table, the watermark and removed choices are
    left unchanged. `season_load_report` holds the number of cells loaded and ledger entries added
    per season. Seasons that are already loaded are skipped.
    """
    source_tables = Tables(spark, source)
    state = State(spark, state_dir)
    if runs.is_run_published(state, JOB, run_time):
        return state
    source_tables.check(*INPUTS)
    tables = write_reporting_snapshot(
        runs.with_stored_state(source_tables, state), state
    )
    loads = Loads(
        tables,
        with_run_time(tables.cells.filter(F.lit(False)), run_time),
        run_time,
        rules,
    )
    with workspace(spark):
        records = AdoptionPlan(loads).records.filter(~F.col(VANISHED))
        write_records(records, loads, state, runs.SEASON_LOAD_TABLE, extend=True)
        entries = build_initial_entries(loads.choices, tables.seasons)
        runs.append_to_ledger(
            tables,
            state,
            explode_copies_distributed(entries, together="planning_choice"),
        )
        state.replace(REPORT_TABLE, _build_report(tables, loads.records))
    state.replace(runs.SEASON_TABLE, mark_loaded(tables.seasons))
    state.marks[JOB] = run_time.isoformat()
    state.publish()
    return state


def _build_report(tables: Tables, loaded_records: DataFrame) -> DataFrame:
    seasons = tables.seasons
    staged = join_lookup(
        loaded_records, get_workbook_context(tables.workbooks), WORKBOOK_ID
    )
    counts_by_season_key = staged.groupBy("seasons_id", *SEASON_KEY).agg(
        F.sum(COPIES).alias("records"),
        F.sum(F.when(is_record_kind(CHOICE), F.col(COPIES))).alias("choices"),
    )
    entry_count = F.col("choices") * F.col(COPIES)
    counts = (
        join_lookup(
            counts_by_season_key, get_initial_season_names(seasons), SEASON_KEY, "left"
        )
        .groupBy("seasons_id")
        .agg(F.sum("records").alias("staged"), F.sum(entry_count).alias("ledger_added"))
    )
    season_flags = mark_loaded(
        seasons.withColumns({"seasons_id": F.col("id"), "mode": season_mode()})
    )
    report = season_flags.join(counts, "seasons_id", "left").fillna(
        0, ["staged", "ledger_added"]
    )
    return report.select(
        "seasons_id", "mode", "staged", "ledger_added", "initial_data_loaded"
    )
