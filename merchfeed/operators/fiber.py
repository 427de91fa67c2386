"""Resolve planning choices to articles and look up their fiber content."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchfeed.functions.text import trimmed
from merchfeed.operators.joins import (
    join_size_aware,
    join_lookup,
    union_all,
    materialize_subset,
)
from merchfeed.sources.tables import filter_by_source
from merchfeed.vocabulary import (
    FIBER_FIELD_LENGTH,
    FIBER_LANGUAGE,
    FIBER_TEXT_CATEGORY,
    INSTANCE_KEY_LENGTH,
    LANGUAGE_CHARACTERISTIC,
)

# Specification columns used to link records, and those that describe a text.
LINK_COLUMNS = ("matnr", "upddat", "recnroot", "recn", "recntvh", "recnmst", "objek")
TEXT_COLUMNS = ("textcat", "header", "atinn", "atwrt")


def select_choice_articles(articles: DataFrame) -> DataFrame:
    """Select each planning choice's representative `article`: the maximum of its `candidates`."""
    return (
        articles.groupBy(trimmed("zz_choiceid").alias("planning_choice"))
        .agg(F.max("matnr").alias("article"), F.count("*").alias("candidates"))
        .filter(F.col("planning_choice").isNotNull())
    )


def get_fiber_texts(master: DataFrame) -> DataFrame:
    """Return one English `fiber_text` for each `matnr` that has any.

    Articles link to the root of a root > header > instance > text hierarchy. The article's
    oldest link is used, with ties broken by minimum text; nulls sort last. Only the minimum text
    is propagated up from each level, so duplicate and branching records cause no join fan-out.
    """
    english_records = filter_by_source(master, "ausp_ehs").filter(
        (F.col("atinn") == LANGUAGE_CHARACTERISTIC) & (F.col("atwrt") == FIBER_LANGUAGE)
    )
    instances = english_records.select(_extract_instance_key().alias("node"))
    fiber_records = filter_by_source(master, "estdf").filter(
        F.col("textcat") == FIBER_TEXT_CATEGORY
    )
    texts = fiber_records.select(
        F.col("recnmst").alias("node"),
        F.substring("header", 1, FIBER_FIELD_LENGTH).alias("fiber_text"),
    )
    links = filter_by_source(master, "estmj").filter(F.col("matnr").isNotNull())
    links = links.select(F.col("recnroot").alias("node"), "matnr", "upddat")
    levels = {
        parent_key: filter_by_source(master, source).select(
            F.col("recn").alias("node"), parent_key
        )
        for source, parent_key in (("estva", "recntvh"), ("estvh", "recnroot"))
    }
    nodes = union_all(texts, *levels.values(), links).select("node")

    texts = _get_min_text(
        join_lookup(texts, instances, "node", "semi", like=nodes), "node"
    )
    for parent_key, children in levels.items():
        texts = _get_min_text(
            join_lookup(children, texts, "node", like=nodes), parent_key
        )
    sort_key = F.struct(
        F.isnull("upddat"), "upddat", F.isnull("fiber_text"), "fiber_text"
    )
    candidates = join_lookup(links, texts, "node", like=nodes)
    return candidates.groupBy("matnr").agg(
        F.min(sort_key)["fiber_text"].alias("fiber_text")
    )


def get_choice_fiber_texts(articles: DataFrame, master: DataFrame) -> DataFrame:
    """Return the `fiber_text` of each planning choice whose representative article has one."""
    choice_articles = select_choice_articles(articles).select(
        "planning_choice", F.col("article").alias("matnr")
    )
    return join_size_aware(choice_articles, get_fiber_texts(master), "matnr").drop(
        "matnr"
    )


def get_article_specifications(master: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the subset of master records that `get_fiber_texts` needs for `articles`."""
    master = master.select("src", *LINK_COLUMNS, *TEXT_COLUMNS)
    links = materialize_subset(
        filter_by_source(master, "estmj"), F.col("matnr"), articles.select("matnr")
    )
    headers = materialize_subset(
        filter_by_source(master, "estvh"), F.col("recnroot"), links.select("recnroot")
    )
    instances = materialize_subset(
        filter_by_source(master, "estva"), F.col("recntvh"), headers.select("recn")
    )
    instance_key = F.when(F.col("src") == "estdf", F.col("recnmst")).otherwise(
        _extract_instance_key()
    )
    details = master.filter(F.col("src").isin("estdf", "ausp_ehs"))
    details = materialize_subset(details, instance_key, instances.select("recn"))
    return union_all(links, headers, instances, details)


def _extract_instance_key() -> Column:
    return F.substring("objek", 1, INSTANCE_KEY_LENGTH)


def _get_min_text(texts: DataFrame, key: str) -> DataFrame:
    return texts.groupBy(F.col(key).alias("node")).agg(
        F.min("fiber_text").alias("fiber_text")
    )
