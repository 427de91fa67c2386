"""Manage the season lifecycle: untracked, then tracked and pending initial load, then delta."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchfeed.functions.cells import WORKBOOK_ID
from merchfeed.operators.counted import count_copies
from merchfeed.operators.joins import join_lookup

UNTRACKED = "untracked"
INITIAL = "initial"
DELTA = "delta"
# Tracked, but with a load flag that is neither `Y` nor `N`: checked for deletions, never staged.
TRACKED = "tracked"

SEASON_KEY = ("season_year", "season_name")


def season_mode() -> Column:
    """Derive a season's mode from its tracking and load flags. Comparisons are case-sensitive."""
    return F.expr(f"""CASE WHEN track_delta IS DISTINCT FROM 'Y' THEN '{UNTRACKED}'
                 WHEN initial_data_loaded = 'N' THEN '{INITIAL}'
                 WHEN initial_data_loaded = 'Y' THEN '{DELTA}'
                 ELSE '{TRACKED}' END""")


def get_tracked_seasons(seasons: DataFrame, *modes: str) -> DataFrame:
    """Return the tracked seasons with their `mode`, optionally filtered to `modes`."""
    with_mode = seasons.withColumn("mode", season_mode())
    return with_mode.filter(F.col("mode").isin(*(modes or (INITIAL, DELTA, TRACKED))))


def get_initial_season_names(seasons: DataFrame) -> DataFrame:
    """Count initial seasons by year and name. A delta season may share the same year and name."""
    season_keys = (
        get_tracked_seasons(seasons, INITIAL).select("year", "name").toDF(*SEASON_KEY)
    )
    return count_copies(season_keys, *SEASON_KEY)


def mark_loaded(seasons: DataFrame) -> DataFrame:
    """Mark seasons in initial mode as loaded, moving them to delta mode."""
    load_flag = F.when(season_mode() == INITIAL, "Y").otherwise(
        F.col("initial_data_loaded")
    )
    return seasons.withColumn("initial_data_loaded", load_flag)


def mark_for_reload(seasons: DataFrame, condition: Column) -> DataFrame:
    """Reset tracked seasons that match `condition` to initial mode."""
    is_tracked = season_mode() != UNTRACKED
    load_flag = F.when(condition & is_tracked, "N").otherwise(
        F.col("initial_data_loaded")
    )
    return seasons.withColumn("initial_data_loaded", load_flag)


def with_stored_load_flags(seasons: DataFrame, stored_seasons: DataFrame) -> DataFrame:
    """Override source load flags where the stored state marks a season as loaded or to reload.

    No run leaves a season in initial mode, so a stored season in that mode is a reload request.
    """
    overrides = stored_seasons.filter(
        (F.col("initial_data_loaded") == "Y") | (season_mode() == INITIAL)
    )
    stored_flags = overrides.select(
        "id", F.col("initial_data_loaded").alias("stored_flag")
    )
    joined = join_lookup(seasons, stored_flags, "id", "left")
    load_flag = F.coalesce("stored_flag", "initial_data_loaded")
    return joined.withColumn("initial_data_loaded", load_flag).drop("stored_flag")


def get_workbook_context(workbooks: DataFrame) -> DataFrame:
    """Return the workbooks with columns renamed to match staged records."""
    return workbooks.withColumnsRenamed(
        {"id": WORKBOOK_ID, "templates_name": "magtemplates_name"}
    )


def get_tracked_workbooks(
    workbooks: DataFrame, seasons: DataFrame, *modes: str
) -> DataFrame:
    """Return workbooks in the seasons from `get_tracked_seasons`, with each season's `mode`."""
    season_modes = get_tracked_seasons(seasons, *modes).select(
        F.col("id").alias("seasons_id"), "mode"
    )
    return join_lookup(get_workbook_context(workbooks), season_modes, "seasons_id")
