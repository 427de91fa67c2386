"""Marketplace catalog: one current row for every article ever exported."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from merchfeed.functions.times import timestamp_literal
from merchfeed.operators.run_log import read_watermark
from merchfeed.plans.article_export import INPUTS, ArticlePlan
from merchfeed.plans.runs import CATALOG_TABLE
from merchfeed.sources.state import State
from merchfeed.sources.tables import Source, Tables
from merchfeed.sources.workspace import materialize, workspace
from merchfeed.vocabulary import ARTICLE_JOB


def run_catalog_upsert(
    spark: SparkSession, source: Source, state_dir: str, run_time: datetime
) -> State:
    """Upsert the articles changed since the last catalog update, keyed on `matnr`.

    A new catalog starts with a full load, timestamped with the article export's watermark from the
    source run log. It then tracks its own watermark, so no changes are missed if it runs less often
    than the export.
    """
    tables = Tables(spark, source)
    state = State(spark, state_dir)
    tables.check(*INPUTS)
    with workspace(spark):
        if CATALOG_TABLE in state:
            watermark = datetime.fromisoformat(state.marks[CATALOG_TABLE])
        else:
            watermark = read_watermark(tables.run_log, ARTICLE_JOB)
            state.replace(
                CATALOG_TABLE, build_catalog_rows(tables, None, loaded_at=watermark)
            )
        changes = materialize(build_catalog_rows(tables, watermark, loaded_at=run_time))
        state.replace(
            CATALOG_TABLE, upsert_articles(state.read(CATALOG_TABLE), changes)
        )
    state.marks[CATALOG_TABLE] = run_time.isoformat()
    state.publish()
    return state


def build_catalog_rows(
    tables: Tables, watermark: datetime | None, loaded_at: datetime
) -> DataFrame:
    """Build one catalog row per article that an export starting from `watermark` would select."""
    rows = ArticlePlan.changed_after(tables, watermark).one_row_each()
    return rows.withColumn("loaded_at", timestamp_literal(loaded_at))


def upsert_articles(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert `changes` into the catalog by `matnr`, leaving other articles unchanged."""
    return catalog.join(changes.select("matnr"), "matnr", "anti").unionByName(changes)
