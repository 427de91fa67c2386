"""Data quality checks and reports on the sources of both exports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from merchfeed.audits import adoption, articles, cells, links, profiles, styles
from merchfeed.functions.cells import ROW_KEY, WORKBOOK_ID
from merchfeed.operators import qualification
from merchfeed.operators.joins import join_lookup
from merchfeed.operators.ledger import LEDGER_KEY
from merchfeed.operators.run_log import read_watermark
from merchfeed.operators.seasons import (
    DELTA,
    get_tracked_seasons,
    get_tracked_workbooks,
)
from merchfeed.plans.loads import Loads, get_candidate_rows, with_master_color_check
from merchfeed.plans.maintenance import QUARANTINE_TABLE, run_cell_validation
from merchfeed.queries import RUN_TIME, new_state_dir
from merchfeed.sources.tables import Tables
from merchfeed.sources.workspace import materialize
from merchfeed.vocabulary import ARTICLE_JOB


def validate_cells(
    spark: SparkSession, input_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Write valid and quarantined cells separately; return the latter with rejection reasons."""
    return run_cell_validation(spark, input_dir, new_state_dir(spark), now).read(
        QUARANTINE_TABLE
    )


def cell_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate cells, which cause record fan-out or hold conflicting values."""
    return cells.find_duplicate_cells(Tables(spark, input_dir).cells)


def workbook_rows_wide(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot the latest cell values into one row per workbook row."""
    return cells.pivot_latest_values(Tables(spark, input_dir).cells)


def row_key_collisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find workbook rows that the legacy export cannot distinguish because their tags collide."""
    return cells.find_row_tag_collisions(Tables(spark, input_dir).cells)


def name_collisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find Names shared by multiple tracked rows, which would overwrite each other on delivery."""
    tables = Tables(spark, input_dir)
    return cells.find_duplicate_names(tables.cells, _get_tracked_workbooks(tables))


def reporting_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find workbook rows that differ between the reporting view and the cells."""
    tables = Tables(spark, input_dir)
    return cells.find_reporting_mismatches(tables.cells, tables.reporting)


def adoption_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count tracked rows that pass each adoption condition, by season and brand, with totals."""
    tables = Tables(spark, input_dir)
    rows = qualification.aggregate_row_facts(
        tables.cells, _get_tracked_workbooks(tables)
    )
    return adoption.compute_adoption_funnel(with_master_color_check(rows, tables))


def qualification_rule_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find rows whose qualification changes when their season moves from initial to delta mode."""
    tables = Tables(spark, input_dir)
    rows = with_master_color_check(get_candidate_rows(tables).filter("stamped"), tables)
    seasons = get_tracked_seasons(tables.seasons)
    return adoption.find_color_rule_mismatches(
        qualification.with_color_name(rows, tables.reporting, seasons)
    )


def overlooked_adoptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find adopted choices that are missing from both the ledger and the next export.

    This happens when a colour is approved after the row's last edit.
    """
    tables = Tables(spark, input_dir)
    rows = with_master_color_check(
        get_candidate_rows(tables, DELTA).filter("stamped"), tables
    )
    staged_choices = Loads.since_last_run(tables, RUN_TIME).choices.select(
        WORKBOOK_ID, "fieldvalue"
    )
    known_choices = tables.ledger.select(*LEDGER_KEY).union(staged_choices)
    adopted_rows = materialize(
        rows.filter("color_approved").select(*ROW_KEY, "seasons_id")
    )
    missed_choices = adoption.find_missed_choices(
        adopted_rows, tables.cells, tables.field_map, known_choices
    )
    missed_with_season = join_lookup(
        missed_choices, adopted_rows, ROW_KEY, like=tables.cells
    )
    return missed_with_season.select(
        *ROW_KEY, "planning_choice", "seasons_id", "last_modified"
    )


def changes_per_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the change volume after each logged run, for planning capacity and reruns."""
    tables = Tables(spark, input_dir)
    return adoption.compute_change_volumes(tables.cells, tables.run_log)


def adopted_choice_listing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the total, listed and priced articles for each adopted choice."""
    tables = Tables(spark, input_dir)
    choices = adoption.get_stamped_choices(tables.cells, _get_tracked_workbooks(tables))
    return adoption.with_article_counts(
        choices, tables.articles, tables.characteristics, tables.master
    )


def article_export_blockers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find listed articles that the export silently excludes, with the reason."""
    tables = Tables(spark, input_dir)
    return articles.find_excluded_articles(
        tables.articles, tables.characteristics, tables.master
    )


def marketplace_withdrawals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find articles delisted since the last run, which the export never reports."""
    tables = Tables(spark, input_dir)
    watermark = read_watermark(tables.run_log, ARTICLE_JOB)
    return articles.find_delisted_articles(
        tables.articles, tables.characteristics, watermark
    )


def missed_article_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find listed articles with size, lifecycle or attribute changes that were not exported."""
    tables = Tables(spark, input_dir)
    watermark = read_watermark(tables.run_log, ARTICLE_JOB)
    return articles.find_missed_changes(
        tables.articles, tables.characteristics, watermark
    )


def attribute_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the completeness of each attribute across listed articles, by category."""
    tables = Tables(spark, input_dir)
    return articles.compute_attribute_coverage(
        tables.articles, tables.characteristics, tables.codes
    )


def orphan_references(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count orphaned keys for nine foreign key relationships between the source tables."""
    return links.count_orphans(links.get_source_foreign_keys(Tables(spark, input_dir)))


def style_identity_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group the design IDs and generic numbers that identify the same style across workbooks."""
    return styles.resolve_style_identities(Tables(spark, input_dir).cells)


def approx_field_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return populated and approximate distinct value counts per field and season."""
    tables = Tables(spark, input_dir)
    return profiles.profile_fields(tables.cells, tables.workbooks)


def approx_adoption_lead_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return approximate quantiles of the lead time to an adoption stamp, by season and channel."""
    tables = Tables(spark, input_dir)
    return profiles.compute_lead_time_quantiles(tables.cells, tables.workbooks)


def approx_frequent_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the most frequent values of each field, such as placeholders that distort matching."""
    return profiles.find_frequent_values(Tables(spark, input_dir).cells)


def _get_tracked_workbooks(tables: Tables) -> DataFrame:
    return get_tracked_workbooks(tables.workbooks, tables.seasons)
