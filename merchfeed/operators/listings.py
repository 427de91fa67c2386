"""Select marketplace listings, detect changes to them, and look up article prices."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchfeed.functions.times import timestamp_literal
from merchfeed.operators.joins import join_size_aware, join_lookup
from merchfeed.sources.tables import filter_by_source
from merchfeed.vocabulary import (
    ACTIVE_PRICE,
    GENERIC_ARTICLE_TYPE,
    LISTED,
    MARKETPLACE,
    PRICE_SALES_ORGANISATION,
    SIZE,
    SIZE_CLASS_TYPE,
    TEXT_LANGUAGE,
)


def get_characteristic_values(characteristics: DataFrame, *names: str) -> DataFrame:
    """Return the values of the named characteristics, keyed by `matnr`."""
    return characteristics.filter(F.col("atinn").isin(*names)).withColumnRenamed(
        "objek", "matnr"
    )


def is_listing() -> Column:
    """Return whether a characteristic row marks its article as listed on the marketplace."""
    return (F.col("atinn") == MARKETPLACE) & (F.col("atwrt") == LISTED)


def is_size() -> Column:
    """Return whether a characteristic row holds its article's size."""
    return (F.col("atinn") == SIZE) & (F.col("klart") == SIZE_CLASS_TYPE)


def characteristic_article_key() -> Column:
    """Return a characteristic row's article number. Only size rows use the unpadded number."""
    return F.when(F.col("atinn") == SIZE, F.col("objek_trim")).otherwise(F.col("objek"))


def get_listings(characteristics: DataFrame) -> DataFrame:
    """Return the article number and last update timestamp of each listing."""
    listings = get_characteristic_values(characteristics, MARKETPLACE).filter(
        is_listing()
    )
    return listings.select("matnr", F.col("last_update_ts").alias("characteristic_ts"))


def get_listed_articles(articles: DataFrame, characteristics: DataFrame) -> DataFrame:
    """Return the articles that have a listing."""
    return articles.join(
        get_listings(characteristics).select("matnr").distinct(), "matnr", "semi"
    )


def get_changed_listings(
    articles: DataFrame, characteristics: DataFrame, watermark: datetime
) -> DataFrame:
    """Return listings where the listing or its article changed after the watermark."""
    article_timestamps = articles.select(
        "matnr", F.col("last_update_ts").alias("article_ts")
    )
    joined = join_lookup(get_listings(characteristics), article_timestamps, "matnr")
    is_changed = F.greatest("article_ts", "characteristic_ts") > timestamp_literal(
        watermark
    )
    return joined.filter(is_changed).select("matnr", "article_ts", "characteristic_ts")


def select_changed_articles(
    articles: DataFrame, characteristics: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Return articles with changed listings, with the number of those listings as `selections`.

    Changes are defined as in `get_changed_listings`. Without a watermark, every listing counts.
    """

    def is_changed(timestamp_col: str) -> Column:
        return (
            F.col(timestamp_col) > timestamp_literal(watermark)
            if watermark
            else F.lit(True)
        )

    listing_counts = (
        get_listings(characteristics)
        .groupBy("matnr")
        .agg(
            F.count("*").alias("listings"),
            F.count_if(is_changed("characteristic_ts")).alias("new"),
        )
    )
    selections = F.when(is_changed("last_update_ts"), F.col("listings")).otherwise(
        F.col("new")
    )
    joined = join_size_aware(articles, listing_counts, "matnr").withColumn(
        "selections", selections
    )
    return joined.filter(F.col("selections") > 0).drop("listings", "new")


def is_sellable() -> Column:
    """Return whether an article is sellable: its type is non-null and not generic (a style)."""
    return F.col("attyp") != GENERIC_ARTICLE_TYPE


def get_english_texts(master_data: DataFrame, source: str) -> DataFrame:
    """Return the English short texts (`mamt`) or descriptions (`makt`), keyed by `zz_style`."""
    texts = filter_by_source(master_data, source).filter(
        F.col("spras") == TEXT_LANGUAGE
    )
    return texts.withColumnRenamed("matnr", "zz_style")


def get_active_prices(master_data: DataFrame) -> DataFrame:
    """Return every active `ticket_price` per article in the marketplace's sales organisation."""
    prices = filter_by_source(master_data, "price").filter(
        (F.col("vkorg") == PRICE_SALES_ORGANISATION) & (F.col("status") == ACTIVE_PRICE)
    )
    return prices.select("matnr", F.col("kbetr").alias("ticket_price"))
