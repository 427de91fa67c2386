"""Audits of the adoption funnel, from planned rows to adopted choices to listed articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchfeed.functions.cells import ROW_KEY, WORKBOOK_ID, filled
from merchfeed.functions.text import trimmed
from merchfeed.operators.joins import join_lookup
from merchfeed.operators.ledger import LEDGER_KEY
from merchfeed.operators.listings import get_active_prices, get_listings
from merchfeed.operators.run_windows import (
    WINDOW_COLUMNS,
    build_run_windows,
    with_run_window,
)
from merchfeed.sources.workspace import materialize
from merchfeed.vocabulary import ADOPTION_JOB, CHOICE_FIELD, STAMP_FIELDS


def compute_adoption_funnel(row_facts: DataFrame) -> DataFrame:
    """Count the rows that reach each funnel step, by brand, by season and overall.

    `row_facts` must already be enriched from the style-colour master.
    """
    with_generic = F.col("generic_cells") > 0
    with_color = with_generic & F.col("color_approved")
    is_adopted = with_color & F.col("stamped")
    steps = {
        "planned": F.lit(True),
        "with_generic": with_generic,
        "with_color": with_color,
        "adopted": is_adopted,
        "with_choice": is_adopted & F.col("has_choice"),
    }
    group_cols = ("seasons_id", "brand_id")
    brand_counts = row_facts.groupBy(*group_cols).agg(
        *(F.count_if(cond).alias(name) for name, cond in steps.items())
    )
    level = (
        F.when(F.grouping("seasons_id") == 1, "all")
        .when(F.grouping("brand_id") == 1, "season")
        .otherwise("brand")
    )
    totals = brand_counts.rollup(*group_cols).agg(
        level.alias("level"), *(F.sum(name).alias(name) for name in steps)
    )
    return totals.filter(F.col("planned") > 0).select("level", *group_cols, *steps)


def find_color_rule_mismatches(row_facts: DataFrame) -> DataFrame:
    """Return stamped rows that pass exactly one of the two colour rules, named in `passes`."""
    mismatches = row_facts.filter(
        F.col("stamped") & (F.col("color_approved") != F.col("color_named"))
    )
    passed_rule = F.when(F.col("color_approved"), "master").otherwise("reporting")
    return mismatches.select(*ROW_KEY, "seasons_id", passed_rule.alias("passes"))


def find_missed_choices(
    adopted_rows: DataFrame,
    cells: DataFrame,
    field_map: DataFrame,
    known_choices: DataFrame,
) -> DataFrame:
    """Return the choices of `adopted_rows` whose (workbook, choice) key is not in `known_choices`.

    `last_modified` is the row's latest edit to an exported field. The row would only be exported
    with a watermark earlier than that.
    """
    adopted_cells = join_lookup(cells, adopted_rows.select(*ROW_KEY), ROW_KEY, "semi")
    choices = adopted_cells.filter(filled(CHOICE_FIELD)).withColumnRenamed(
        "fieldvalue", "planning_choice"
    )
    distinct_choices = choices.select(*ROW_KEY, "planning_choice").distinct()
    missed_choices = materialize(
        join_lookup(distinct_choices, known_choices, LEDGER_KEY, "anti")
    )
    missed_cells = join_lookup(cells, missed_choices.select(*ROW_KEY), ROW_KEY, "semi")
    mapped_cells = join_lookup(missed_cells, field_map, "fields_id", "semi", like=cells)
    latest_edits = mapped_cells.groupBy(*ROW_KEY).agg(
        F.max("modified_date").alias("last_modified")
    )
    return join_lookup(missed_choices, latest_edits, ROW_KEY, "left")


def get_stamped_choices(cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Return the distinct choices of stamped rows for each season in `workbooks`."""
    choices = cells.filter(filled(CHOICE_FIELD))
    stamped_keys = cells.filter(filled(*STAMP_FIELDS)).select(*ROW_KEY).distinct()
    stamped_choices = join_lookup(choices, stamped_keys, ROW_KEY, "semi", like=cells)
    with_season = join_lookup(
        stamped_choices,
        workbooks.select(WORKBOOK_ID, "seasons_id"),
        WORKBOOK_ID,
        like=cells,
    )
    return with_season.select(
        "seasons_id", F.col("fieldvalue").alias("planning_choice")
    ).distinct()


def with_article_counts(
    choices: DataFrame,
    articles: DataFrame,
    characteristics: DataFrame,
    master: DataFrame,
) -> DataFrame:
    """Add total, listed and priced article counts and price range to `get_stamped_choices` rows."""
    prices = (
        get_active_prices(master)
        .groupBy("matnr")
        .agg(
            F.min("ticket_price").alias("lowest"),
            F.max("ticket_price").alias("highest"),
        )
    )
    listed = (
        get_listings(characteristics)
        .select("matnr")
        .distinct()
        .withColumn("on_sale", F.lit(True))
    )
    counts = (
        articles.join(listed.join(prices, "matnr", "left"), "matnr", "left")
        .groupBy(trimmed("zz_choiceid").alias("planning_choice"))
        .agg(
            F.count("*").alias("article_count"),
            F.count("on_sale").alias("listed"),
            F.count("lowest").alias("priced"),
            F.min("lowest").alias("min_price"),
            F.max("highest").alias("max_price"),
        )
    )
    with_counts = choices.join(counts, "planning_choice", "left").select(
        "seasons_id", *counts.columns
    )
    return with_counts.fillna(0, ["article_count", "listed", "priced"])


def compute_change_volumes(cells: DataFrame, run_log: DataFrame) -> DataFrame:
    """Count the cells, rows and workbooks that changed between consecutive adoption runs."""
    count_cols = ("cell_count", "row_count", "workbook_count")
    volumes = (
        with_run_window(cells, "modified_date", run_log, ADOPTION_JOB)
        .groupBy("window_start", *ROW_KEY)
        .agg(F.count("*").alias("cells"))
        .groupBy("window_start", WORKBOOK_ID)
        .agg(F.sum("cells").alias("cells"), F.count("*").alias("rows"))
        .groupBy("window_start")
        .agg(F.sum("cells"), F.sum("rows"), F.count("*"))
        .toDF("window_start", *count_cols)
    )
    windows = build_run_windows(run_log, ADOPTION_JOB).join(
        volumes, "window_start", "left"
    )
    return windows.fillna(0, list(count_cols)).select(*WINDOW_COLUMNS, *count_cols)
