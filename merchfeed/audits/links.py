"""Referential integrity checks for the source tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchfeed.functions.cells import WORKBOOK_ID
from merchfeed.operators.joins import union_all
from merchfeed.sources.tables import Tables, filter_by_source


class ForeignKey(NamedTuple):
    """A constraint on single-column DataFrames: every value in `keys` should exist in `targets`."""

    name: str
    keys: DataFrame
    targets: DataFrame


def get_source_foreign_keys(tables: Tables) -> list[ForeignKey]:
    """Return foreign keys whose violation makes an export silently drop a row or blank a value."""
    cells = tables.cells
    workbooks = tables.workbooks
    articles = tables.articles
    workbook_ids = workbooks.select("id")
    article_numbers = articles.select("matnr")
    brands = filter_by_source(tables.codes, "brands").select("id")
    subclasses = filter_by_source(tables.codes, "hierarchy").select("zz_subclass")
    linked_roots = filter_by_source(tables.master, "estmj").select("recnroot")
    return [
        ForeignKey("cell_workbook", cells.select(WORKBOOK_ID), workbook_ids),
        ForeignKey(
            "cell_field",
            cells.select("fields_id"),
            tables.field_map.select("fields_id"),
        ),
        ForeignKey("ledger_workbook", tables.ledger.select(WORKBOOK_ID), workbook_ids),
        ForeignKey(
            "workbook_season",
            workbooks.select("seasons_id"),
            tables.seasons.select("id"),
        ),
        ForeignKey("workbook_brand", workbooks.select("brand_id"), brands),
        ForeignKey("article_style", articles.select("zz_style"), article_numbers),
        ForeignKey("article_subclass", articles.select("zz_subclass1"), subclasses),
        ForeignKey(
            "characteristic_article",
            tables.characteristics.select("objek"),
            article_numbers,
        ),
        ForeignKey(
            "spec_root",
            linked_roots,
            filter_by_source(tables.master, "estvh").select("recnroot"),
        ),
    ]


def count_orphans(foreign_keys: list[ForeignKey]) -> DataFrame:
    """Count checked rows, null keys, orphan rows and distinct orphan keys per foreign key.

    Both sides of all foreign keys are counted by key in a single aggregation, which avoids joins.
    """

    def tag_keys(
        fk: ForeignKey, key_df: DataFrame, ref_count: int, is_target: bool
    ) -> DataFrame:
        key = key_df[0].cast("string")
        tagged = key_df.select(F.lit(fk.name), key, F.lit(ref_count), F.lit(is_target))
        return tagged.toDF("link", "key", "uses", "is_target")

    # A placeholder row keeps a foreign key in the result even if both of its tables are empty.
    placeholder = foreign_keys[0].keys.sparkSession.range(0, 1, numPartitions=1)
    key_stats = (
        union_all(
            *(tag_keys(fk, fk.keys, 1, False) for fk in foreign_keys),
            *(tag_keys(fk, fk.targets, 0, True) for fk in foreign_keys),
            *(tag_keys(fk, placeholder, 0, False) for fk in foreign_keys),
        )
        .groupBy("link", "key")
        .agg(F.sum("uses").alias("uses"), F.bool_or("is_target").alias("found"))
    )
    ref_count = F.col("uses")
    is_orphan = F.isnotnull("key") & ~F.col("found") & (ref_count > 0)
    return key_stats.groupBy("link").agg(
        F.sum(ref_count).alias("checked"),
        F.sum(F.when(F.isnull("key"), ref_count).otherwise(0)).alias("null_keys"),
        F.sum(F.when(is_orphan, ref_count).otherwise(0)).alias("orphans"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )
