"""Streaming jobs that run all or part of the adoption export from the cell change feed.

The feed only identifies what changed. All other row attributes are read from the input tables when
the batch runs, so those tables must be at least as fresh as the feed.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from merchfeed.functions.cells import ROW_KEY, WORKBOOK_ID, filled, hash_row_key
from merchfeed.functions.times import timestamp_literal
from merchfeed.operators import ledger
from merchfeed.operators.dates import rewrite_dates
from merchfeed.operators.joins import (
    join_size_aware,
    add_match_flag,
    join_lookup,
    filter_by_keys,
    materialize_subset,
)
from merchfeed.operators.records import CONTENT_COLUMNS, DATE_COLUMNS, with_run_time
from merchfeed.operators.seasons import (
    DELTA,
    INITIAL,
    get_tracked_seasons,
    get_tracked_workbooks,
)
from merchfeed.operators.staging import filter_changed_cells
from merchfeed.plans import runs
from merchfeed.plans.adoption_export import (
    INPUTS,
    write_reporting_snapshot,
    write_results,
)
from merchfeed.plans.adoption_plan import AdoptionPlan
from merchfeed.plans.loads import Loads, get_candidate_rows, with_master_color_check
from merchfeed.plans.rules import CORRECTED
from merchfeed.plans.working_sets import subset_for_qualification, subset_for_export
from merchfeed.sources.state import State
from merchfeed.sources.tables import Source, Tables
from merchfeed.sources.workspace import materialize
from merchfeed.streaming.batches import StreamTarget, get_starting_watermark
from merchfeed.streaming.running_table import IncrementalTable
from merchfeed.vocabulary import ADDED, ADOPTION_JOB, CHOICE_FIELD, NEW

DELTA_TABLE = "staged_changes"
DELTA_COLUMNS = (*ROW_KEY, *CONTENT_COLUMNS, *DATE_COLUMNS)
NEXT_SWEEP = "adoption_export.next_sweep"

ANNOUNCED_CHOICES = IncrementalTable(
    "announced_choices",
    """
    SELECT magtemplates_id, planning_choice, earliest.new_add_delete, earliest.first_modified
    FROM (SELECT magtemplates_id, planning_choice,
                 min(struct(first_modified, new_add_delete)) AS earliest
          FROM {parts} GROUP BY ALL)""",
)


def start_adoption_export(
    cells: DataFrame,
    source: Source,
    target: StreamTarget,
    sweep_every: timedelta = timedelta(days=1),
) -> StreamingQuery:
    """Run the corrected adoption export for each micro-batch of changed cells.

    Each batch appends to `staging` and `archive` with its own run time, updates the ledger and
    seasons, and logs the run. Regardless of batch boundaries, every changed cell of an adopted row
    with a choice is exported if a single run would export it. Cells that were already exported,
    including in an initial load or with an added row, are skipped on arrival. The choice and its
    derived records are re-emitted, because later changes could not be matched without them.

    A batch reads only the data relevant to its cells and detects deleted choices only in their
    workbooks. A full sweep scans all workbooks instead and refreshes `reporting_snapshot`. It runs
    on the first batch, once per `sweep_every`, and whenever a season needs an initial load.
    """

    def process_batch(batch_df: DataFrame, state: State) -> None:
        input_tables = Tables(batch_df.sparkSession, source)
        run_time = target.clock()
        input_tables.check(*INPUTS)
        tables = runs.with_stored_state(input_tables, state)
        changed_cells = materialize(
            with_run_time(_filter_batch_changes(batch_df, tables, state), run_time)
        )
        if runs.STAGING_TABLE in state:
            changed_cells = materialize(
                _find_unstaged_cells(
                    changed_cells, tables, state.read(runs.STAGING_TABLE)
                )
            )
        is_sweep_due = run_time.isoformat() >= state.marks.get(NEXT_SWEEP, "")
        is_full_sweep = (
            is_sweep_due or not get_tracked_seasons(tables.seasons, INITIAL).isEmpty()
        )
        if is_full_sweep:
            export_tables = write_reporting_snapshot(tables, state)
            state.marks[NEXT_SWEEP] = (run_time + sweep_every).isoformat()
        else:
            export_tables = subset_for_export(tables, changed_cells)
        plan = AdoptionPlan(Loads(export_tables, changed_cells, run_time, CORRECTED))
        record_counts = write_results(
            plan, state, extend=True, whole_ledger=is_full_sweep
        )
        runs.PendingRun(
            ADOPTION_JOB, tables, state, {run_time: 0, **record_counts}
        ).log()

    return target.start("adoption_export", cells, process_batch)


def start_delta_staging(
    cells: DataFrame, source: Source, target: StreamTarget
) -> StreamingQuery:
    """Append the changed cells of adopted rows to `staged_changes`, deduplicated across batches."""

    def process_batch(batch_df: DataFrame, state: State) -> None:
        tables = Tables(batch_df.sparkSession, source)
        changed_cells = materialize(_filter_batch_changes(batch_df, tables, state))
        mapped_cells = join_lookup(changed_cells, tables.field_map, "fields_id")
        records = join_lookup(
            mapped_cells,
            _get_adopted_rows(changed_cells, tables),
            ROW_KEY,
            "semi",
            like=changed_cells,
        )
        records = records.select(*DELTA_COLUMNS).distinct()
        if DELTA_TABLE in state:
            records = _exclude_existing_records(
                state.read(DELTA_TABLE), records, changed_cells
            )
        state.append(DELTA_TABLE, records)
        state.compact_small_parts(DELTA_TABLE)

    return target.start(DELTA_TABLE, cells, process_batch)


def start_choice_flags(
    cells: DataFrame, source: Source, target: StreamTarget
) -> StreamingQuery:
    """Upsert choices into `ANNOUNCED_CHOICES` and append each one to the stored ledger once.

    Flags are derived only from the input ledger, so they are independent of arrival order.
    """

    def process_batch(batch_df: DataFrame, state: State) -> None:
        tables = Tables(batch_df.sparkSession, source)
        choices = materialize(
            _filter_batch_changes(batch_df, tables, state)
            .groupBy(WORKBOOK_ID, F.col("fieldvalue").alias("planning_choice"))
            .agg(F.min("modified_date").alias("first_modified"))
        )
        workbooks = get_tracked_workbooks(
            tables.workbooks, tables.seasons, DELTA
        ).select(WORKBOOK_ID)
        workbooks = add_match_flag(
            workbooks, tables.ledger.select(WORKBOOK_ID), "known"
        )
        flag = F.when(F.col("known"), ADDED).otherwise(NEW).alias("new_add_delete")
        new_choices = join_lookup(
            _exclude_existing_pairs(tables.ledger, choices),
            workbooks,
            WORKBOOK_ID,
            like=choices,
        )
        flagged_choices = materialize(
            new_choices.select(*ledger.LEDGER_KEY, flag, "first_modified")
        )
        ANNOUNCED_CHOICES.upsert(flagged_choices, state)

        entries = flagged_choices.select(
            *ledger.LEDGER_KEY, timestamp_literal(target.clock()).alias("date_created")
        )
        if runs.LEDGER_TABLE in state:
            entries = _exclude_existing_pairs(state.read(runs.LEDGER_TABLE), entries)
        runs.append_to_ledger(tables, state, entries)

    return target.start(
        ANNOUNCED_CHOICES.name, cells.filter(filled(CHOICE_FIELD)), process_batch
    )


def _filter_batch_changes(
    batch_df: DataFrame, tables: Tables, state: State
) -> DataFrame:
    return filter_changed_cells(
        batch_df, get_starting_watermark(tables, state, ADOPTION_JOB)
    )


def _get_adopted_rows(changed_cells: DataFrame, tables: Tables) -> DataFrame:
    """Return the keys of adopted delta-season rows that have changed cells."""
    tables = subset_for_qualification(tables, changed_cells)
    stamped_rows = get_candidate_rows(tables, DELTA).filter("stamped")
    return (
        with_master_color_check(stamped_rows, tables)
        .filter("color_approved")
        .select(*ROW_KEY)
    )


def _find_unstaged_cells(
    changed_cells: DataFrame, tables: Tables, staging: DataFrame
) -> DataFrame:
    """Return the changed cells that would produce a record not yet in `staging`."""
    mapped_cells = join_lookup(changed_cells.distinct(), tables.field_map, "fields_id")
    unstaged_records = _exclude_existing_records(
        staging, rewrite_dates(mapped_cells, tables.field_map), changed_cells
    )
    return (
        unstaged_records.withColumn("fieldvalue", F.col("raw_value"))
        .select(*changed_cells.columns)
        .distinct()
    )


def _exclude_existing_records(
    history: DataFrame, records: DataFrame, changed_cells: DataFrame
) -> DataFrame:
    """Anti-join the records of `changed_cells` against `history` using null-safe equality.

    Files containing only data older than the earliest change are skipped. The remaining history is
    filtered to matching row keys and modification times before any shuffle.
    """
    (min_modified_date,) = changed_cells.agg(F.min("modified_date")).first()
    recent_history = history.select(*DELTA_COLUMNS).filter(
        F.col("modified_date") >= timestamp_literal(min_modified_date)
    )
    change_hash = F.xxhash64(hash_row_key(), "modified_date")
    join_key = F.struct(*DELTA_COLUMNS).alias("record")
    existing_records = materialize_subset(
        recent_history, change_hash, changed_cells.select(change_hash)
    ).select(join_key)
    return join_size_aware(
        records.select("*", join_key), existing_records, "record", "anti"
    ).drop("record")


def _exclude_existing_pairs(ledger_entries: DataFrame, pairs: DataFrame) -> DataFrame:
    """Anti-join workbook-choice `pairs` against the ledger, prefiltered to their planning choices."""
    candidate_entries = filter_by_keys(
        ledger_entries, F.col("planning_choice"), pairs.select("planning_choice")
    )
    return pairs.join(
        candidate_entries.select(*ledger.LEDGER_KEY).distinct(),
        list(ledger.LEDGER_KEY),
        "anti",
    )
