"""Audits of missing master data for listed articles and of changes the export does not detect."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchfeed.functions.times import timestamp_literal
from merchfeed.operators.attributes import get_coded_values, get_value_texts
from merchfeed.operators.facets import EXPORTED_ATTRIBUTES
from merchfeed.operators.joins import add_match_flag, join_lookup
from merchfeed.operators.listings import (
    get_characteristic_values,
    characteristic_article_key,
    get_english_texts,
    is_listing,
    is_sellable,
    is_size,
    get_listed_articles,
)
from merchfeed.sources.tables import filter_by_source
from merchfeed.vocabulary import CODED_ATTRIBUTES, MARKETPLACE, STYLE_LIFECYCLE

NO_CATEGORY = "NONE"


def find_excluded_articles(
    articles: DataFrame, characteristics: DataFrame, master: DataFrame
) -> DataFrame:
    """Return listed articles excluded from the export, with the first `reason` that applies."""
    flagged = get_listed_articles(articles, characteristics)
    for source in ("mamt", "makt"):
        styles = get_english_texts(master, source).select("zz_style")
        flagged = add_match_flag(flagged, styles, f"has_{source}", like=articles)
    reason = (
        F.when(F.isnull("attyp"), "no_type")
        .when(~is_sellable(), "generic")
        .when(F.isnull("zz_style"), "no_style")
        .when(~F.col("has_mamt"), "no_short_text")
        .when(~F.col("has_makt"), "no_description")
    )
    return flagged.select("matnr", "zz_style", reason.alias("reason")).filter(
        F.isnotnull("reason")
    )


def find_delisted_articles(
    articles: DataFrame, characteristics: DataFrame, watermark: datetime
) -> DataFrame:
    """Return unlisted articles whose marketplace characteristic changed after the watermark.

    The export only selects listed articles, so it never reports a delisting.
    """
    listing_status = (
        get_characteristic_values(characteristics, MARKETPLACE)
        .groupBy("matnr")
        .agg(F.count_if(is_listing()), F.max("last_update_ts"))
        .toDF("matnr", "listings", "changed_at")
    )
    delisted = listing_status.filter(
        (F.col("listings") == 0) & (F.col("changed_at") > timestamp_literal(watermark))
    )
    return delisted.join(articles, "matnr", "semi").drop("listings")


def find_missed_changes(
    articles: DataFrame, characteristics: DataFrame, watermark: datetime
) -> DataFrame:
    """Return listed, sellable articles that changed but are skipped by the export.

    Change detection covers only the article and its listing, not the exported size, lifecycle
    and attributes.
    """
    updated_at = F.col("last_update_ts")
    watermark_ts = timestamp_literal(watermark)
    is_exported = F.col("atinn").isin(STYLE_LIFECYCLE, *EXPORTED_ATTRIBUTES) | is_size()
    is_change = is_exported & (updated_at > watermark_ts)
    changes = (
        characteristics.filter(is_listing() | is_change)
        .groupBy(characteristic_article_key().alias("matnr"))
        .agg(
            F.bool_or(is_listing()).alias("listed"),
            F.count_if(is_listing() & (updated_at > watermark_ts)).alias(
                "new_listings"
            ),
            F.count_if(is_change).alias("changed_values"),
            F.max(updated_at).alias("changed_at"),
        )
        .filter("listed AND new_listings = 0 AND changed_values > 0")
    )
    unchanged = articles.filter(
        is_sellable() & (updated_at.isNull() | (updated_at <= watermark_ts))
    )
    return changes.join(unchanged, "matnr", "semi").select(
        "matnr", "changed_values", "changed_at"
    )


def compute_attribute_coverage(
    articles: DataFrame, characteristics: DataFrame, codes: DataFrame
) -> DataFrame:
    """Count listed articles that have a code, and a text for it, per category and attribute."""
    texts = get_value_texts(codes).filter(F.isnotnull("attribute_value"))
    text_keys = texts.select("attribute_name", "counter")
    coded_values = add_match_flag(
        get_coded_values(characteristics), text_keys, "has_text"
    )
    # Pivot to one column per attribute: null if there is no code, else whether any code has a text.
    attribute_flags = coded_values.groupBy("matnr").agg(
        *(
            F.bool_or(F.when(F.col("attribute_name") == name, F.col("has_text"))).alias(
                name
            )
            for name in CODED_ATTRIBUTES
        )
    )
    categories = (
        filter_by_source(codes, "hierarchy")
        .groupBy(F.col("zz_subclass").alias("zz_subclass1"))
        .agg(F.min("zz_category").alias("category"))
    )
    listed = get_listed_articles(articles, characteristics).join(
        attribute_flags, "matnr", "left"
    )
    with_category = join_lookup(
        listed, categories, "zz_subclass1", "left", like=articles
    )
    counts = (
        F.struct(
            F.lit(name).alias("attribute_name"),
            F.count("*").alias("listed"),
            F.count(name).alias("coded"),
            F.count_if(name).alias("decoded"),
        )
        for name in CODED_ATTRIBUTES
    )
    return (
        with_category.fillna({"category": NO_CATEGORY})
        .groupBy("category")
        .agg(F.array(*counts).alias("counts"))
        .select("category", F.inline("counts"))
        .withColumn("decoded_share", F.col("decoded") / F.col("listed"))
    )
