"""Reconcile the ledger with the workbooks, or rebuild it from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchfeed.functions.cells import ROW_KEY, WORKBOOK_ID, filled, is_in_fields
from merchfeed.operators.counted import COPIES, count_copies
from merchfeed.operators.joins import add_match_flag, join_lookup
from merchfeed.operators.ledger import LEDGER_KEY
from merchfeed.operators.run_windows import with_run_window
from merchfeed.operators.sizing import materialize_if_large
from merchfeed.vocabulary import ADOPTION_JOB, CHOICE_FIELD, GENERIC_FIELD, STAMP_FIELDS


def reconcile_ledger(ledger: DataFrame, live_choices: DataFrame) -> DataFrame:
    """Return every choice in `ledger` or `live_choices`, with its row count on each side.

    `overpruned` flags the live entries that the legacy pruning rule would remove.
    """
    ledger_counts = count_copies(ledger, *LEDGER_KEY).withColumnRenamed(
        COPIES, "ledger_entries"
    )
    joined = ledger_counts.join(
        live_choices.withColumnRenamed(COPIES, "choice_cells"), list(LEDGER_KEY), "full"
    )
    joined = materialize_if_large(joined.fillna(0, ["ledger_entries", "choice_cells"]))
    stale_entries = joined.filter(F.col("choice_cells") == 0)
    flagged = add_match_flag(joined, stale_entries.select(WORKBOOK_ID), "workbook_hit")
    flagged = add_match_flag(
        flagged, stale_entries.select("planning_choice"), "choice_hit", like=joined
    )
    state = (
        F.when(F.col("choice_cells") == 0, "ledger_only")
        .when(F.col("ledger_entries") == 0, "cells_only")
        .otherwise("both")
    )
    is_overpruned = (state == "both") & F.col("workbook_hit") & F.col("choice_hit")
    status_cols = (state.alias("state"), is_overpruned.alias("overpruned"))
    non_null_choices = flagged.filter(F.isnotnull("planning_choice"))
    return non_null_choices.select(
        *LEDGER_KEY, "ledger_entries", "choice_cells", *status_cols
    )


def rebuild_ledger(
    cells: DataFrame, workbooks: DataFrame, run_log: DataFrame
) -> DataFrame:
    """Return the adopted choices in `workbooks`, dated by the first run that could process them.

    A choice is ready once the choice, a generic number and a stamp are all saved in the same row.
    `date_created` is null if there has been no run since.
    """
    modified_at = F.col("modified_date")
    dated_cells = cells.filter(modified_at.isNotNull())
    adopted_rows = (
        dated_cells.filter(filled(GENERIC_FIELD, *STAMP_FIELDS))
        .groupBy(*ROW_KEY)
        .agg(
            F.min(F.when(is_in_fields(GENERIC_FIELD), modified_at)).alias("generic_at"),
            F.min(F.when(is_in_fields(*STAMP_FIELDS), modified_at)).alias("stamp_at"),
        )
        .dropna()
    )
    choices = dated_cells.filter(filled(CHOICE_FIELD)).withColumnRenamed(
        "fieldvalue", "planning_choice"
    )
    ready_at = F.min(F.greatest(modified_at, "generic_at", "stamp_at")).alias(
        "ready_at"
    )
    entries = (
        join_lookup(choices, adopted_rows, ROW_KEY, like=cells)
        .groupBy(*LEDGER_KEY)
        .agg(ready_at)
    )
    tracked_entries = join_lookup(
        entries, workbooks.select(WORKBOOK_ID), WORKBOOK_ID, "semi", like=cells
    )
    windowed_entries = with_run_window(
        tracked_entries, "ready_at", run_log, ADOPTION_JOB
    )
    return windowed_entries.select(
        *LEDGER_KEY, "ready_at", F.col("window_end").alias("date_created")
    )
