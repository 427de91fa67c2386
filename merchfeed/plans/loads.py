"""Input loads for the adoption export: delta, backfill, initial and generics."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchfeed.functions.cells import (
    ROW_KEY,
    WORKBOOK_ID,
    is_in_fields,
    is_record_kind,
    hash_row_key,
    build_row_tag,
)
from merchfeed.operators import qualification, staging
from merchfeed.operators.counted import sum_copies
from merchfeed.operators.joins import join_lookup, union_all, materialize_subset
from merchfeed.operators.records import (
    CHOICE_CONTEXT_COLUMNS,
    STAGED_RECORD_COLUMNS,
    with_run_time,
    with_choice_context,
)
from merchfeed.operators.run_log import read_watermark
from merchfeed.operators.seasons import (
    DELTA,
    INITIAL,
    get_tracked_seasons,
    get_tracked_workbooks,
    get_workbook_context,
)
from merchfeed.operators.sizing import is_small, materialize_if_large
from merchfeed.plans.rules import LEGACY, Rules
from merchfeed.session import run_concurrently
from merchfeed.sources.tables import Tables
from merchfeed.sources.workspace import materialize
from merchfeed.vocabulary import ADOPTION_JOB, CHOICE, GENERIC_FIELD


def get_candidate_rows(tables: Tables, *modes: str) -> DataFrame:
    """Return rows with a generic number in tracked seasons, optionally filtered by `modes`."""
    workbooks = get_tracked_workbooks(tables.workbooks, tables.seasons, *modes)
    return qualification.get_rows_with_generic(tables.cells, workbooks)


def with_master_color_check(rows: DataFrame, tables: Tables) -> DataFrame:
    """Check each candidate row's color against the style-color master."""
    return qualification.with_approved_color(rows, tables.cells, tables.stylecolors)


def with_reporting_color_check(rows: DataFrame, tables: Tables) -> DataFrame:
    """Check each candidate row's color against the reporting data for initial-load seasons."""
    seasons = get_tracked_seasons(tables.seasons, INITIAL)
    return qualification.with_color_name(rows, tables.reporting, seasons)


def get_color_checked_rows(tables: Tables, *modes: str) -> DataFrame:
    """Return the rows from `get_candidate_rows` with both color checks applied."""
    return with_reporting_color_check(
        with_master_color_check(get_candidate_rows(tables, *modes), tables), tables
    )


def get_changes_since_last_run(
    tables: Tables, run_time: datetime, bounded: bool = False
) -> DataFrame:
    """Return cells modified after the adoption watermark, assigned to the run at `run_time`."""
    watermark = read_watermark(tables.run_log, ADOPTION_JOB)
    changed_cells = staging.filter_changed_cells(
        tables.cells, watermark, run_time if bounded else None
    )
    return with_run_time(changed_cells, run_time)


@dataclass(frozen=True)
class Loads:
    """Records and copy counts for all four loads, given the `changed` cells and their run times."""

    tables: Tables
    changed: DataFrame
    run_time: datetime
    rules: Rules = LEGACY

    @classmethod
    def since_last_run(cls, tables: Tables, run_time: datetime) -> "Loads":
        """Build the loads from the logged watermark, using the legacy rules."""
        return cls(tables, get_changes_since_last_run(tables, run_time), run_time)

    @cached_property
    def in_play(self) -> DataFrame:
        """The keys of rows that changed or are pending an initial load, including duplicates."""
        tables = self.tables
        initial_workbooks = get_tracked_workbooks(
            tables.workbooks, tables.seasons, INITIAL
        ).select(WORKBOOK_ID)
        generic_cells = tables.cells.filter(is_in_fields(GENERIC_FIELD))
        pending_cells = join_lookup(
            generic_cells, materialize_if_large(initial_workbooks), WORKBOOK_ID, "semi"
        )
        return union_all(self.changed, pending_cells).select(*ROW_KEY)

    @cached_property
    def is_sparse(self) -> bool:
        """Whether the input is large and few enough rows are affected to justify pre-filtering.

        True for a typical nightly run, but not for a large initial load or after a long outage.
        """
        cells = self.tables.cells
        field_map = self.tables.field_map
        return (
            not is_small(cells)
            and self.in_play.count() * field_map.count() < cells.count()
        )

    @cached_property
    def working_tables(self) -> Tables:
        """The input tables, with cells and reporting pre-filtered to affected rows if `is_sparse`."""
        tables = self.tables
        if not self.is_sparse:
            return tables
        # A delete notice's tag can also collide, and its workbook may exist only in the ledger.
        workbook_ids = union_all(
            get_workbook_context(tables.workbooks), tables.ledger
        ).select(WORKBOOK_ID)
        rows = staging.find_rows_sharing_tag(
            self.in_play, workbook_ids, self.rules.exact_rows
        )
        keys = materialize(rows.select(hash_row_key().alias("key")))
        cells, reporting = run_concurrently(
            tables.spark,
            lambda: materialize_subset(tables.cells, hash_row_key(), keys),
            lambda: materialize_subset(tables.reporting, hash_row_key(), keys),
        )
        return tables.replacing(mat_cells=cells, mat_reporting=reporting)

    @cached_property
    def tags(self) -> DataFrame:
        """The row tag of every cell in `working_tables`."""
        return self.working_tables.cells.select(
            build_row_tag(self.rules.exact_rows).alias("tag")
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The rows that qualify for any load, with a copy count per load."""
        rows = get_color_checked_rows(self.working_tables, DELTA, INITIAL)
        if self.rules.unique_records:
            rows = qualification.cap_match_counts(rows)
        copy_counts = rows.select(
            *ROW_KEY,
            qualification.delta_copies().alias("delta"),
            qualification.initial_copies().alias("initial"),
            qualification.generic_copies().alias("generic"),
        )
        return materialize(
            copy_counts.filter("delta > 0 OR initial > 0 OR generic > 0")
        )

    @cached_property
    def records(self) -> DataFrame:
        """The union of all four loads. The initial and generics loads share one scan of the cells."""
        cells = self.working_tables.cells
        field_map = self.tables.field_map
        delta = staging.stage_cells(self.changed, self.rows, field_map, F.col("delta"))
        delta = materialize_if_large(delta)
        backfill = staging.backfill_choices(
            delta, cells, self.rules.exact_rows, self.tags
        )
        initial_and_generics = staging.stage_cells(
            with_run_time(cells, self.run_time),
            self.rows,
            field_map,
            F.col("initial"),
            F.col("generic"),
        )
        return union_all(
            delta, materialize_if_large(union_all(backfill, initial_and_generics))
        )

    @cached_property
    def names(self) -> DataFrame:
        """The records that provide a row's Name, deduplicated with their copy counts summed."""
        name_records = self.records.filter(staging.provides_name())
        with_context = with_choice_context(name_records, self.tables.workbooks)
        return materialize(
            sum_copies(with_context, *STAGED_RECORD_COLUMNS, *CHOICE_CONTEXT_COLUMNS)
        )

    @cached_property
    def choices(self) -> DataFrame:
        """The planning choice records, which feed most downstream steps."""
        return self.names.filter(is_record_kind(CHOICE))
