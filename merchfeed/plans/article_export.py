"""Article export: export one wide row for each changed marketplace article."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchfeed.functions.text import without_leading_zeros
from merchfeed.operators import facets
from merchfeed.operators.attributes import filter_english_codes
from merchfeed.operators.counted import COPIES, explode_copies_distributed
from merchfeed.operators.joins import materialize_subset
from merchfeed.operators.listings import (
    characteristic_article_key,
    is_sellable,
    select_changed_articles,
)
from merchfeed.operators.run_log import read_watermark
from merchfeed.plans.rules import LEGACY, Rules
from merchfeed.plans.runs import (
    ARTICLE_TABLE,
    RUN_LOG_TABLE,
    PendingRun,
    is_run_published,
)
from merchfeed.session import run_concurrently
from merchfeed.sources.schemas import ARTICLE_EXPORT_SCHEMA
from merchfeed.sources.state import State
from merchfeed.sources.tables import Source, Tables
from merchfeed.sources.workspace import materialize, workspace
from merchfeed.vocabulary import ARTICLE_JOB

INPUTS = ("run_log", "articles", "article_chars", "master_records", "code_lists")

# Maps export columns to the article columns they are copied from.
ARTICLE_COLUMNS = {
    "product_hierarchy": "prdha",
    "level3": "matkl",
    "gross_weight": "brgew",
    "net_weight": "ntgew",
    "generic_number": "zz_style",
    "vendor_gtin": "ean11",
}


@dataclass(frozen=True)
class ArticlePlan:
    """The sellable `articles` selected for export and their master data `facets`."""

    articles: DataFrame
    facets: list[facets.Facet]

    @classmethod
    def changed_after(cls, tables: Tables, watermark: datetime | None) -> "ArticlePlan":
        """Build a plan for listed articles changed after `watermark`, or all of them if it is None."""
        sellable = tables.articles.filter(is_sellable())
        articles = materialize(
            select_changed_articles(sellable, tables.characteristics, watermark)
        )
        facet_characteristics = tables.characteristics.filter(
            F.col("atinn").isin(*facets.CHARACTERISTICS)
        )
        facet_master = tables.master.filter(F.col("src").isin(*facets.MASTER_SOURCES))
        article_and_style_keys = articles.select("matnr").union(
            articles.select("zz_style")
        )
        characteristics, master = run_concurrently(
            tables.spark,
            lambda: materialize_subset(
                facet_characteristics,
                characteristic_article_key(),
                articles.select("matnr"),
            ),
            lambda: materialize_subset(
                facet_master, F.col("matnr"), article_and_style_keys
            ),
        )
        return cls(
            articles, facets.build_export_facets(characteristics, master, tables.codes)
        )

    def rows(self) -> DataFrame:
        """Return an export row for each master data combination per article, keeping duplicates."""
        combinations = facets.with_combinations(self.articles, self.facets)
        with_counts = combinations.withColumn(
            COPIES, F.col(COPIES) * facets.count_selection_copies()
        )
        rows = _with_export_columns(with_counts).selectExpr(
            *ARTICLE_EXPORT_SCHEMA.names, COPIES
        )
        return explode_copies_distributed(rows, together="article")

    def unique_rows(self) -> DataFrame:
        """Return one export row for each distinct master data combination per article."""
        combinations = facets.with_combinations(self.articles, self.facets)
        return _with_export_columns(combinations).selectExpr(
            *ARTICLE_EXPORT_SCHEMA.names
        )

    def one_row_each(self) -> DataFrame:
        """Return one row per `matnr` with the minimum of each column across its `rows`."""
        min_values = facets.with_min_values(self.articles, self.facets)
        listed = min_values.withColumn("listed", F.lit(True))
        return _with_export_columns(listed).select(
            "matnr", *ARTICLE_EXPORT_SCHEMA.names
        )

    def row_counts(self) -> DataFrame:
        """Return the total and distinct export row counts per `matnr`."""
        return facets.with_totals(self.articles, self.facets).select(
            "matnr",
            "selections",
            (F.col(COPIES) * facets.count_selection_copies()).alias("export_rows"),
            F.col("variants").alias("distinct_rows"),
        )


def run_article_export(
    spark: SparkSession,
    source: Source,
    state_dir: str,
    run_time: datetime,
    rules: Rules = LEGACY,
) -> State:
    """Overwrite `marketplace_articles` with articles changed since the last run, and log the run.

    Both writes are published atomically, so a failed run is safe to retry. Rerunning a completed
    run is a no-op.
    """
    state = State(spark, state_dir)
    if is_run_published(state, ARTICLE_JOB, run_time):
        return state
    return prepare_article_export(
        Tables(spark, source), state, run_time, rules
    ).finish()


def prepare_article_export(
    tables: Tables, state: State, run_time: datetime, rules: Rules = LEGACY
) -> PendingRun:
    """Write the target table for inspection, without logging or publishing the run."""
    tables.check(*INPUTS)
    if RUN_LOG_TABLE in state:
        tables = tables.replacing(run_log=state.read(RUN_LOG_TABLE))
    watermark = read_watermark(tables.run_log, ARTICLE_JOB)
    if rules.english_attributes:
        tables = tables.replacing(code_lists=filter_english_codes(tables.codes))
    with workspace(tables.spark):
        plan = ArticlePlan.changed_after(tables, watermark)
        rows = plan.unique_rows() if rules.unique_records else plan.rows()
        written_rows = state.replace(ARTICLE_TABLE, rows)
    return PendingRun(ARTICLE_JOB, tables, state, {run_time: written_rows.count()})


def _with_export_columns(articles: DataFrame) -> DataFrame:
    article_number = without_leading_zeros("matnr")
    return articles.withColumns(
        {
            "article": article_number,
            "name": article_number,
            "market_place": facets.market_place(),
            **{
                target_col: F.col(source_col)
                for target_col, source_col in ARTICLE_COLUMNS.items()
            },
        }
    )
