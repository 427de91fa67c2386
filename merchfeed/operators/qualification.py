"""Determine which workbook rows qualify as adopted.

A row is adopted once it has a generic number, an adoption stamp and a colour. In a delta season
the colour must be approved in the style-colour master; in an initial load it must have a
marketing name in the reporting view. Duplicate cells and approvals make a row qualify multiple
times, which is tracked as a copy count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchfeed.functions.cells import (
    ROW_KEY,
    WORKBOOK_ID,
    filled,
    is_in_fields,
    get_field_value,
)
from merchfeed.operators.counted import COPIES, count_copies, join_counted
from merchfeed.operators.joins import add_match_flag, join_lookup
from merchfeed.operators.seasons import DELTA, INITIAL, SEASON_KEY
from merchfeed.operators.sizing import can_broadcast, is_small, materialize_if_large
from merchfeed.sources.workspace import materialize
from merchfeed.vocabulary import (
    CHANNEL_STAMP_FIELDS,
    CHOICE_FIELD,
    COLOR_FIELD,
    GENERIC_FIELD,
    STAMP_FIELDS,
    STYLE_FIELD,
)

QUALIFYING_FIELDS = (STYLE_FIELD, COLOR_FIELD, GENERIC_FIELD, *STAMP_FIELDS)
STYLE_COLOR_KEY = ("style", "color", *SEASON_KEY)


def aggregate_row_facts(cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Aggregate the cells of `workbooks` into one fixed-size row per workbook row.

    `style` and `color` hold the row's values, unless `contested` marks it as multivalued. Cells
    from other workbooks are filtered out before aggregating if that needs no extra shuffle.
    """
    style = get_field_value(STYLE_FIELD)
    color = get_field_value(COLOR_FIELD)
    has_style_and_color = (F.count(style) > 0) & (F.count(color) > 0)
    is_multivalued = (F.min(style) != F.max(style)) | (F.min(color) != F.max(color))
    workbook_context = workbooks.select(
        WORKBOOK_ID, "mode", "seasons_id", "brand_id", *SEASON_KEY
    )
    workbook_context = (
        workbook_context if is_small(cells) else materialize(workbook_context)
    )
    is_broadcastable = can_broadcast(workbook_context, to=cells)
    input_cells = (
        join_lookup(cells, workbook_context, WORKBOOK_ID, "semi")
        if is_broadcastable
        else cells
    )
    facts = input_cells.groupBy(*ROW_KEY).agg(
        F.count(get_field_value(GENERIC_FIELD)).alias("generic_cells"),
        F.bool_or(filled(*STAMP_FIELDS)).alias("stamped"),
        F.bool_or(filled(CHOICE_FIELD)).alias("has_choice"),
        F.min(style).alias("style"),
        F.count(style).alias("style_cells"),
        F.min(color).alias("color"),
        F.count(color).alias("color_cells"),
        (has_style_and_color & is_multivalued).alias("contested"),
    )
    return join_lookup(facts, workbook_context, WORKBOOK_ID, like=cells)


def get_rows_with_generic(cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Return row facts for rows with a generic number, which every qualification rule requires."""
    qualifying_cells = cells.filter(filled(*QUALIFYING_FIELDS))
    return (
        aggregate_row_facts(qualifying_cells, workbooks)
        .filter(F.col("generic_cells") > 0)
        .drop("has_choice")
    )


def get_approved_style_colors(style_colors: DataFrame) -> DataFrame:
    """Return the style-colour master with copy counts, renamed to match workbook row columns."""
    key_values = style_colors.select(
        "zz_plmid", "zz_choiceid", "flex_year", "flex_season"
    )
    return count_copies(key_values.toDF(*STYLE_COLOR_KEY), *STYLE_COLOR_KEY)


def with_approved_color(
    row_facts: DataFrame, cells: DataFrame, style_colors: DataFrame
) -> DataFrame:
    """Join row facts to the style-colour master.

    Adds `color_matches`, the number of matching combinations of style cell, colour cell and master
    row for the row's season, and `color_approved`, which is true if there is at least one.
    """
    row_facts = materialize_if_large(row_facts)
    approved_colors = materialize_if_large(get_approved_style_colors(style_colors))
    multivalued_matches = _match_multivalued_rows(
        row_facts.filter("contested"), cells, approved_colors
    )
    joined = join_lookup(
        row_facts,
        approved_colors.withColumnRenamed(COPIES, "listed"),
        STYLE_COLOR_KEY,
        "left",
    )
    joined = join_lookup(
        joined,
        materialize_if_large(multivalued_matches),
        ROW_KEY,
        "left",
        like=row_facts,
    )
    match_count_expr = (
        "if(contested, contested_matches, style_cells * color_cells * listed)"
    )
    return joined.withColumns(
        {
            "color_matches": F.expr(f"coalesce({match_count_expr}, 0)"),
            "color_approved": F.expr(
                "if(contested, contested_pairs, listed) IS NOT NULL"
            ),
        }
    ).drop("listed", "contested_matches", "contested_pairs")


def _match_multivalued_rows(
    row_facts: DataFrame, cells: DataFrame, approved_colors: DataFrame
) -> DataFrame:
    """Match rows with multiple styles or colours without cross joining styles and colours.

    Each style is joined to its approved colours, which are then filtered to those in the row.
    """
    row_keys = materialize_if_large(row_facts.select(*ROW_KEY, *SEASON_KEY))
    cell_values = join_lookup(
        cells.filter(filled(STYLE_FIELD, COLOR_FIELD)), row_keys, ROW_KEY, like=cells
    )
    cell_values = materialize_if_large(
        count_copies(cell_values, *ROW_KEY, *SEASON_KEY, "fields_id", "fieldvalue")
    )
    styles = cell_values.filter(is_in_fields(STYLE_FIELD)).withColumnRenamed(
        "fieldvalue", "style"
    )
    colors = cell_values.filter(is_in_fields(COLOR_FIELD)).withColumnRenamed(
        "fieldvalue", "color"
    )
    candidates = join_counted(
        styles, approved_colors, ("style", *SEASON_KEY), lookup_like=approved_colors
    )
    matches = join_counted(
        candidates, colors.select(*ROW_KEY, "color", COPIES), (*ROW_KEY, "color")
    )
    return matches.groupBy(*ROW_KEY).agg(
        F.sum(COPIES).alias("contested_matches"), F.count("*").alias("contested_pairs")
    )


def get_rows_with_color_name(reporting: DataFrame, seasons: DataFrame) -> DataFrame:
    """Return the keys of reporting rows that have a colour marketing name in one of `seasons`."""
    named_rows = reporting.filter(F.col("color_marketing_name").isNotNull())
    shortnames = seasons.select(F.col("shortname").alias("season_shortname"))
    return join_lookup(named_rows, shortnames, "season_shortname", "semi").select(
        *ROW_KEY
    )


def with_color_name(
    row_facts: DataFrame, reporting: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Add a `color_named` flag that is true for rows returned by `get_rows_with_color_name`."""
    return add_match_flag(
        row_facts,
        get_rows_with_color_name(reporting, seasons),
        "color_named",
        like=reporting,
    )


def cap_match_counts(row_facts: DataFrame) -> DataFrame:
    """Cap the counts from `with_approved_color` so each row qualifies at most once per load."""
    capped_counts = {
        "generic_cells": F.lit(1),
        "color_matches": F.col("color_approved").cast("int"),
    }
    return row_facts.withColumns(capped_counts)


def delta_copies() -> Column:
    """Return a row's copy count for the delta load. Requires `with_approved_color`."""
    return F.expr(f"if(mode = '{DELTA}' AND stamped, generic_cells * color_matches, 0)")


def initial_copies() -> Column:
    """Return a row's copy count for the initial load. Requires `with_color_name`."""
    return F.expr(
        f"if(mode = '{INITIAL}' AND stamped AND color_named, generic_cells, 0)"
    )


def generic_copies() -> Column:
    """Return a row's copy count as a style without a colour. Requires `with_approved_color`."""
    return F.expr(f"if(mode = '{INITIAL}' AND NOT color_approved, generic_cells, 0)")


def get_channel_stamps(cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Return the stamped rows of `workbooks` with their channel flags and latest stamp time."""
    stamp_cells = cells.filter(filled(*STAMP_FIELDS))
    stamped_rows = stamp_cells.groupBy(*ROW_KEY).agg(
        *(
            F.bool_or(is_in_fields(field_id)).alias(channel)
            for channel, field_id in CHANNEL_STAMP_FIELDS.items()
        ),
        F.max("modified_date").alias("last_stamped"),
    )
    return join_lookup(
        stamped_rows, workbooks.select(WORKBOOK_ID), WORKBOOK_ID, "semi", like=cells
    )


def get_style_color_pairs(
    cells: DataFrame, workbooks: DataFrame, style_colors: DataFrame
) -> DataFrame:
    """Return each row's style-colour pairs with copy counts and the number of master `matches`."""

    def count_field_values(field_id: int, alias: str) -> DataFrame:
        return count_copies(
            cells.filter(filled(field_id)), *ROW_KEY, F.col("fieldvalue").alias(alias)
        )

    styles = count_field_values(STYLE_FIELD, "style")
    colors = count_field_values(COLOR_FIELD, "color")
    pairs = join_counted(styles, colors, ROW_KEY, like=cells, lookup_like=cells)
    pairs = join_lookup(
        pairs, workbooks.select(WORKBOOK_ID, *SEASON_KEY), WORKBOOK_ID, like=cells
    )
    approved_colors = get_approved_style_colors(style_colors).withColumnRenamed(
        COPIES, "matches"
    )
    joined = join_lookup(
        materialize_if_large(pairs), approved_colors, STYLE_COLOR_KEY, "left"
    )
    return joined.fillna({"matches": 0})
