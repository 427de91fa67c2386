"""Flag staged planning choices as new, added or known by comparing them with the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchfeed.functions.cells import ROW_KEY, WORKBOOK_ID
from merchfeed.operators.joins import add_match_flag, join_lookup
from merchfeed.operators.records import FLAG, RUN_TIME
from merchfeed.operators.seasons import SEASON_KEY, get_initial_season_names
from merchfeed.vocabulary import ADDED, NEW

ROW_RUN_KEY = (*ROW_KEY, RUN_TIME)


def classify_changes(
    choices: DataFrame,
    cells: DataFrame,
    seasons: DataFrame,
    ledger: DataFrame,
    new_entries: DataFrame | None = None,
) -> DataFrame:
    """Add `new_add_delete` and its `reason` to choice records derived from `cells`.

    Each workbook row gets one flag, from the first matching rule:

    - `N`, initial_season: the record's season year and name match an initial season;
    - `N`, new_workbook: the ledger has no entries for its workbook;
    - `A`, new_choice: one of the row's choices is not in the ledger (a null never matches);
    - no flag, known.

    When the records span several runs, `new_entries` holds the ledger entries those runs create.
    Each takes effect from the first run after its `date_created`.
    """
    entries = ledger.withColumn("_given", F.lit(True))
    if new_entries is not None:
        entries = entries.unionByName(new_entries.withColumn("_given", F.lit(False)))
    entries = entries.withColumnRenamed("planning_choice", "fieldvalue")

    workbook_rows = (
        _with_known_flag(choices, entries, [WORKBOOK_ID, "fieldvalue"], like=choices)
        .groupBy(*ROW_RUN_KEY, *SEASON_KEY)
        .agg(F.bool_and("known").alias("choices_known"))
    )
    workbook_rows = _with_known_flag(workbook_rows, entries, [WORKBOOK_ID], like=cells)
    initial_seasons = get_initial_season_names(seasons).select(*SEASON_KEY)
    workbook_rows = add_match_flag(
        workbook_rows, initial_seasons, "initial", like=choices
    )

    is_initial = F.col("initial")
    is_new_workbook = ~F.col("known")
    has_new_choice = ~F.col("choices_known")
    flag = F.when(is_initial | is_new_workbook, NEW).when(has_new_choice, ADDED)
    reason = (
        F.when(is_initial, "initial_season")
        .when(is_new_workbook, "new_workbook")
        .when(has_new_choice, "new_choice")
        .otherwise("known")
    )
    flags = workbook_rows.select(*ROW_RUN_KEY, flag.alias(FLAG), reason.alias("reason"))
    return join_lookup(choices, flags, ROW_RUN_KEY, like=cells)


def _with_known_flag(
    df: DataFrame, entries: DataFrame, keys: list[str], like: DataFrame
) -> DataFrame:
    """Add `known`: whether the ledger contains `keys` at the start of the row's run."""
    first_seen = entries.groupBy(*keys).agg(
        F.bool_or("_given").alias("_given"), F.min("date_created").alias("_entered")
    )
    is_known = F.col("_given") | (F.col("_entered") < F.col(RUN_TIME))
    joined = join_lookup(df, first_seen, keys, "left", like)
    return joined.withColumn("known", is_known.eqNullSafe(True)).drop(
        "_given", "_entered"
    )
