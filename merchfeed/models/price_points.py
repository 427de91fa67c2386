"""Suggest an article's price point from its price and the price points of other styles.

A price point describes how expensive an article is for its kind. The model is additive in log
price: each price point has a baseline level, each kind of article adds an offset to all baselines,
and an article is assigned the price point whose adjusted baseline is nearest to its log price.

Baselines and offsets are computed from sums, so the contribution of an article's own style can be
subtracted exactly. Every suggestion is thus a held-out prediction, with no folds and no refitting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchfeed.functions.times import integer_divide
from merchfeed.operators.attributes import decode
from merchfeed.operators.joins import join_lookup
from merchfeed.operators.listings import get_active_prices
from merchfeed.operators.sizing import materialize_if_large
from merchfeed.sources.workspace import materialize
from merchfeed.vocabulary import PRICE_POINT

# An article's kind is the first non-null value among these columns.
KIND_COLUMNS = ("matkl", "prdha", "zz_subclass1", "zz_subrand1")
# Articles are grouped into families by style; an article without a style is its own family.
FAMILY_COLUMNS = ("zz_style", "matnr")
ALL_KINDS = "all"
# Log prices are stored as integer thousandths, so that sums do not depend on aggregation order.
LEVEL_UNITS = 1000


def get_priced_articles(
    articles: DataFrame, characteristics: DataFrame, master: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return articles with their minimum active `ticket_price` and `known` price point, if unique."""
    prices = get_active_prices(master).dropna()
    prices = prices.groupBy("matnr").agg(F.min("ticket_price").alias("ticket_price"))
    value = F.col("attribute_value")
    known_price_points = (
        decode(characteristics.filter(F.col("atinn") == PRICE_POINT), codes)
        .groupBy("matnr")
        .agg(F.when(F.min(value) == F.max(value), F.min(value)).alias("known"))
    )
    return articles.join(prices, "matnr").join(known_price_points, "matnr", "left")


def suggest_price_points(priced_articles: DataFrame) -> DataFrame:
    """Add `predicted` to `get_priced_articles` output; null only if no other style is labelled."""
    features = materialize(
        priced_articles.select(
            "matnr",
            "ticket_price",
            "known",
            _coalesce_with_name(FAMILY_COLUMNS).alias("family"),
            _coalesce_with_name(KIND_COLUMNS).alias("kind"),
            F.floor(F.log1p(F.greatest("ticket_price", F.lit(0))) * LEVEL_UNITS).alias(
                "level"
            ),
        )
    )
    with_models = join_lookup(
        features, _fit_leave_one_out_models(features), ("family", "kind"), "left"
    )

    def with_distance(candidate: Column) -> Column:
        distance = F.abs(F.col("level") - F.col("shift") - candidate["usual"])
        return F.struct(distance, candidate["known"].alias("known"))

    nearest = F.array_min(F.transform("options", with_distance))["known"]
    return with_models.select(
        "matnr", "ticket_price", "known", nearest.alias("predicted")
    )


def _fit_leave_one_out_models(features: DataFrame) -> DataFrame:
    """Fit baselines (`options`) and an offset (`shift`) per family and kind, holding the family out."""
    scoped = features.withColumn("scope", F.explode(F.array("kind", F.lit(ALL_KINDS))))
    family_totals = materialize_if_large(
        scoped.filter(F.isnotnull("known"))
        .groupBy("scope", "known", "family")
        .agg(F.count("*").alias("own_count"), F.sum("level").alias("own_sum"))
    )
    scope_totals = family_totals.groupBy("scope", "known").agg(
        F.sum("own_count").alias("all_count"), F.sum("own_sum").alias("all_sum")
    )

    # Price points are value texts from the code lists, which bounds this join and the list below.
    model_keys = scoped.select("family", "kind", "scope").distinct()
    totals = join_lookup(model_keys, scope_totals, "scope", like=scoped)
    totals = join_lookup(
        totals, family_totals, ("scope", "known", "family"), "left", like=family_totals
    ).fillna(0)
    train_count = F.col("all_count") - F.col("own_count")
    train_sum = F.col("all_sum") - F.col("own_sum")
    is_global = F.col("scope") == ALL_KINDS
    price_point_stats = (
        totals.filter(train_count > 0)
        .groupBy("family", "kind", "known")
        .agg(
            F.max(F.when(is_global, integer_divide(train_sum, train_count))).alias(
                "usual"
            ),
            F.sum(F.when(is_global, 0).otherwise(train_count)).alias("peers"),
            F.sum(F.when(is_global, 0).otherwise(train_sum)).alias("peer_levels"),
        )
    )
    # A pseudocount of one shrinks the offset towards zero for kinds with few observations.
    residual_sum = F.sum(F.col("peer_levels") - F.col("peers") * F.col("usual"))
    return price_point_stats.groupBy("family", "kind").agg(
        integer_divide(residual_sum, F.sum("peers") + 1).alias("shift"),
        F.collect_list(F.struct("usual", "known")).alias("options"),
    )


def _coalesce_with_name(columns: tuple[str, ...]) -> Column:
    """Return the first non-null value, prefixed with its column name to avoid code collisions."""
    return F.coalesce(
        *(F.concat(F.lit(f"{name} "), name) for name in columns), F.lit("none")
    )
