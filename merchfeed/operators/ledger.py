"""Maintain the ledger of exported planning choices: add new entries, find and remove stale ones."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchfeed.functions.cells import WORKBOOK_ID, filled
from merchfeed.functions.times import timestamp_literal
from merchfeed.operators.counted import (
    COPIES,
    count_copies,
    join_counted,
    with_unit_copies,
)
from merchfeed.operators.joins import add_match_flag, join_lookup, union_all
from merchfeed.operators.records import (
    DATE_COLUMNS,
    FLAG,
    PLACEHOLDER_EXPRS,
    RUN_TIME,
    VANISHED,
    build_content_columns,
)
from merchfeed.operators.seasons import (
    SEASON_KEY,
    get_initial_season_names,
    get_tracked_workbooks,
)
from merchfeed.vocabulary import CHOICE, CHOICE_FIELD, DELETED

LEDGER_KEY = (WORKBOOK_ID, "planning_choice")
LEDGER_COLUMNS = (*LEDGER_KEY, "date_created")

ACTION_KEPT = "kept"
ACTION_INSERTED = "inserted"
ACTION_DELETED = "deleted"


def get_active_choices(
    cells: DataFrame, workbooks: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Return the planning choices in each workbook of a tracked season, with their cell counts."""
    choice_cells = cells.filter(filled(CHOICE_FIELD))
    choice_counts = count_copies(
        choice_cells, WORKBOOK_ID, F.col("fieldvalue").alias("planning_choice")
    )
    tracked_ids = get_tracked_workbooks(workbooks, seasons).select(WORKBOOK_ID)
    return join_lookup(choice_counts, tracked_ids, WORKBOOK_ID, "semi", like=cells)


def find_stale_entries(ledger: DataFrame, active_choices: DataFrame) -> DataFrame:
    """Return ledger entries missing from `active_choices`, including those with a null choice."""
    return join_lookup(ledger, active_choices.select(*LEDGER_KEY), LEDGER_KEY, "anti")


def build_initial_entries(choices: DataFrame, seasons: DataFrame) -> DataFrame:
    """Build entries from choice records, counting a copy per initial season with their year and name."""
    return _to_ledger_entries(
        join_counted(choices, get_initial_season_names(seasons), SEASON_KEY)
    )


def build_delete_notices(stale_entries: DataFrame, run_time: datetime) -> DataFrame:
    """Build a choice record flagged `D` per stale entry, with placeholders for the deleted row."""
    columns = {
        **{
            name: F.expr(placeholder) for name, placeholder in PLACEHOLDER_EXPRS.items()
        },
        **build_content_columns(CHOICE, F.col("planning_choice")),
        **dict.fromkeys((*DATE_COLUMNS, RUN_TIME), timestamp_literal(run_time)),
        FLAG: F.lit(DELETED),
        VANISHED: F.lit(True),
    }
    return with_unit_copies(
        stale_entries.select(*LEDGER_KEY).withColumns(columns).drop("planning_choice")
    )


def prune_stale_entries(ledger: DataFrame, stale_entries: DataFrame) -> DataFrame:
    """Remove entries whose workbook and choice each appear, independently, in `stale_entries`.

    This legacy rule over-deletes: if (1, a) and (2, b) are stale, an active (1, b) is removed too.
    Entries with a null choice are never removed. `compute_merge_actions` avoids both problems.
    """
    flagged = add_match_flag(ledger, stale_entries.select(WORKBOOK_ID), "workbook_hit")
    flagged = add_match_flag(
        flagged, stale_entries.select("planning_choice"), "choice_hit", like=ledger
    )
    return flagged.filter(~(F.col("workbook_hit") & F.col("choice_hit"))).select(
        *LEDGER_COLUMNS
    )


def compute_merge_actions(
    ledger: DataFrame, choices: DataFrame, active_choices: DataFrame
) -> DataFrame:
    """Return one entry per existing or newly staged ledger key, with its merge `action`.

    Active keys are kept or inserted, and inactive ledger keys are deleted. An existing key keeps
    its earliest ledger date; an inserted key takes the time of the first run that staged it.
    """
    combined = union_all(
        ledger.select(*LEDGER_KEY, F.col("date_created").alias("entered")),
        _to_ledger_entries(choices).select(
            *LEDGER_KEY, F.col("date_created").alias("staged")
        ),
        active_choices.select(*LEDGER_KEY, F.lit(True).alias("live")),
    )
    aggregated = (
        combined.filter(F.col("planning_choice").isNotNull())
        .groupBy(*LEDGER_KEY)
        .agg(*(F.min(name).alias(name) for name in ("entered", "staged", "live")))
    )
    is_active = F.col("live").isNotNull()
    action = F.when(
        F.col("entered").isNotNull(),
        F.when(is_active, ACTION_KEPT).otherwise(ACTION_DELETED),
    ).when(is_active & F.col("staged").isNotNull(), ACTION_INSERTED)
    date_created = F.coalesce("entered", "staged").alias("date_created")
    return aggregated.select(*LEDGER_KEY, date_created, action.alias("action")).filter(
        F.col("action").isNotNull()
    )


def filter_by_action(merge_actions: DataFrame, *action_types: str) -> DataFrame:
    """Return the entries from `compute_merge_actions` whose action is in `action_types`."""
    return merge_actions.filter(F.col("action").isin(*action_types)).select(
        *LEDGER_COLUMNS
    )


def _to_ledger_entries(choices: DataFrame) -> DataFrame:
    return choices.select(WORKBOOK_ID, "fieldvalue", RUN_TIME, COPIES).toDF(
        *LEDGER_COLUMNS, COPIES
    )
