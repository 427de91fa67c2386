"""Queries for the article export, its individual lookups and the downstream catalog."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchfeed.operators import attributes, facets
from merchfeed.operators.counted import (
    COPIES,
    explode_copies_distributed,
    explode_copies,
)
from merchfeed.operators.joins import join_lookup
from merchfeed.operators.listings import get_changed_listings, is_sellable
from merchfeed.operators.run_log import read_watermark, find_new_runs
from merchfeed.plans.article_export import (
    ArticlePlan,
    prepare_article_export,
    run_article_export,
)
from merchfeed.plans.catalog import run_catalog_upsert
from merchfeed.plans.rules import CORRECTED
from merchfeed.plans.runs import ARTICLE_TABLE, CATALOG_TABLE, RUN_LOG_TABLE
from merchfeed.queries import EARLIER_RUN_TIME, RUN_TIME, new_state_dir, reopen_state
from merchfeed.sources.state import State
from merchfeed.sources.tables import Tables
from merchfeed.vocabulary import ARTICLE_JOB


def marketplace_article_export(
    spark: SparkSession, input_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the article export end to end and return its target table."""
    state = run_article_export(spark, input_dir, new_state_dir(spark), run_time)
    return reopen_state(state).read(ARTICLE_TABLE)


def marketplace_article_export_corrected(
    spark: SparkSession, input_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the article export with the corrected rules: English attribute texts, no duplicates."""
    state = run_article_export(
        spark, input_dir, new_state_dir(spark), run_time, CORRECTED
    )
    return reopen_state(state).read(ARTICLE_TABLE)


def article_export_restart(
    spark: SparkSession,
    input_dir: str,
    run_times: tuple[datetime, datetime] = (EARLIER_RUN_TIME, RUN_TIME),
) -> DataFrame:
    """Simulate a restart and return the new run log entries.

    The first run is aborted before it is logged, then retried and followed by the second run.
    """
    tables = Tables(spark, input_dir)
    state_dir = new_state_dir(spark)
    prepare_article_export(tables, State(spark, state_dir), run_times[0])
    for run_time in run_times:
        run_article_export(spark, input_dir, state_dir, run_time)
    new_runs = find_new_runs(
        tables.run_log, State(spark, state_dir).read(RUN_LOG_TABLE)
    )
    return new_runs.select("runtime", "watermark", "records")


def marketplace_catalog_upsert(
    spark: SparkSession, input_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the catalog after a full load and one upsert of the changed articles."""
    state = run_catalog_upsert(spark, input_dir, new_state_dir(spark), run_time)
    return reopen_state(state).read(CATALOG_TABLE)


def article_fanout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return articles that fan out to multiple export rows, with their distinct row counts."""
    tables = Tables(spark, input_dir)
    plan = ArticlePlan.changed_after(
        tables, read_watermark(tables.run_log, ARTICLE_JOB)
    )
    return plan.row_counts().filter(F.col("export_rows") > 1)


def changed_articles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return marketplace listings where the listing or its article changed since the last run."""
    tables = Tables(spark, input_dir)
    watermark = read_watermark(tables.run_log, ARTICLE_JOB)
    return get_changed_listings(tables.articles, tables.characteristics, watermark)


def decode_attributes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode the characteristic codes of all articles into text values."""
    tables = Tables(spark, input_dir)
    decoded = attributes.decode(tables.characteristics, tables.codes)
    return explode_copies(
        join_lookup(decoded, tables.articles.select("matnr"), "matnr", "semi")
    )


def pivot_attributes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot the seven decoded attributes into one row per article."""
    tables = Tables(spark, input_dir)
    pivoted = attributes.side_by_side(
        attributes.decode(tables.characteristics, tables.codes)
    )
    return pivoted.join(tables.articles, "matnr", "semi")


def article_style_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the English short text and description of each sellable article's style."""
    tables = Tables(spark, input_dir)
    sellable = tables.articles.filter(is_sellable())
    texts = facets.with_combinations(
        sellable, facets.build_style_text_facets(tables.master)
    )
    style = F.col("zz_style").alias("generic_number")
    return _expand_copies(texts, style, "product_short_desc", "generic_desc")


def article_dimensions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the sub-brand and product hierarchy of each article."""
    tables = Tables(spark, input_dir)
    enriched = facets.with_combinations(
        tables.articles, facets.build_dimension_facets(tables.codes)
    )
    return explode_copies(enriched).select(
        "matnr", "subbrand", "subbrand_descr", *facets.HIERARCHY_COLUMNS
    )


def size_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the size label of each article."""
    tables = Tables(spark, input_dir)
    sizes = facets.build_size_facet(tables.characteristics, tables.codes)
    return _expand_copies(facets.with_combinations(tables.articles, [sizes]), "size_us")


def marketplace_and_lifecycle(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the marketplace listing status and lifecycle stage of each article."""
    tables = Tables(spark, input_dir)
    status = facets.with_combinations(
        tables.articles, facets.build_status_facets(tables.characteristics)
    )
    return _expand_copies(status, facets.market_place(), "style_lifecycle")


def article_master_and_price(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the merchandising data and active ticket price of each article."""
    tables = Tables(spark, input_dir)
    lookups = facets.build_merchandising_facets(tables.master, tables.codes)
    enriched = facets.with_combinations(tables.articles, lookups)
    return _expand_copies(enriched, *facets.MERCHANDISING_COLUMNS, "ticket_price")


def _expand_copies(df: DataFrame, *columns: Column | str) -> DataFrame:
    return explode_copies_distributed(
        df.select("matnr", *columns, COPIES), together="matnr"
    )
