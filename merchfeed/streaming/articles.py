"""Detect changed marketplace articles from the article and characteristic feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from merchfeed.functions.times import timestamp_literal
from merchfeed.operators.joins import union_all
from merchfeed.operators.listings import get_listings
from merchfeed.sources.state import State
from merchfeed.sources.tables import Source, Tables
from merchfeed.streaming.batches import StreamTarget, get_starting_watermark
from merchfeed.streaming.running_table import IncrementalTable
from merchfeed.vocabulary import ARTICLE_JOB

BOTH = "both"

CHANGED_ARTICLES = IncrementalTable(
    "changed_articles",
    f"""
    SELECT matnr, if(min(cause) = max(cause), min(cause), '{BOTH}') AS cause,
           max(changed_at) AS changed_at
    FROM {{parts}} GROUP BY matnr""",
)


def start_changed_articles(
    articles: DataFrame,
    characteristics: DataFrame,
    source: Source,
    target: StreamTarget,
) -> StreamingQuery:
    """Upsert listed articles whose master row or listing changed into `CHANGED_ARTICLES`.

    Either side may arrive first. A stream-stream join would retain every row indefinitely, so the
    streams are unioned and aggregated into one small state row per article instead.
    """
    events = union_all(
        articles.select(
            "matnr", F.col("last_update_ts"), F.lit(True).alias("is_article")
        ),
        get_listings(characteristics).withColumn("is_listing", F.lit(True)),
    )
    article_states = (
        events.filter(F.isnotnull("matnr"))
        .groupBy("matnr")
        .agg(*(F.max(name).alias(name) for name in events.columns[1:]))
    )

    def process_batch(batch_df: DataFrame, state: State) -> None:
        tables = Tables(batch_df.sparkSession, source)
        watermark = timestamp_literal(
            get_starting_watermark(tables, state, ARTICLE_JOB)
        )
        timestamp_columns = ("last_update_ts", "characteristic_ts")
        article_changed, listing_changed = (
            F.col(name) > watermark for name in timestamp_columns
        )
        cause = (
            F.when(article_changed & listing_changed, BOTH)
            .when(article_changed, "article")
            .otherwise("listing")
        )
        changed_rows = batch_df.filter(
            F.col("is_article")
            & F.col("is_listing")
            & (article_changed | listing_changed)
        )
        updates = changed_rows.select(
            "matnr",
            cause.alias("cause"),
            F.greatest(*timestamp_columns).alias("changed_at"),
        )
        CHANGED_ARTICLES.upsert(updates, state)

    return target.start(CHANGED_ARTICLES.name, article_states, process_batch, "update")
