"""Model an article's master data as independent facets.

A facet is a group of export columns from one lookup, such as the price or the size label. Each
facet can have several rows per article, and the export contains their Cartesian product. Because
facets share no columns, aggregates over that product (counts, minimum values) can be computed per
facet, without materializing the product.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchfeed.functions.text import concat_non_null, trimmed
from merchfeed.operators import attributes
from merchfeed.operators.counted import (
    COPIES,
    count_copies,
    join_counted,
    with_unit_copies,
    sum_copies,
)
from merchfeed.operators.listings import (
    get_active_prices,
    get_characteristic_values,
    get_english_texts,
    is_size,
)
from merchfeed.operators.sizing import estimate_task_count
from merchfeed.sources.tables import filter_by_source
from merchfeed.vocabulary import (
    CODED_ATTRIBUTES,
    LISTED,
    MARKETPLACE,
    SIZE,
    STYLE_LIFECYCLE,
)

# Map each export column to its source column in the master data.
HIERARCHY_COLUMNS = {
    "level1": "zz_sector",
    "level1_desc": "zz_sec_desc",
    "level2": "zz_category",
    "level2_desc": "zz_cat_desc",
    "level3_desc": "zz_class_desc",
    "subclass_name": "zz_subclass_desc",
}
MERCHANDISING_COLUMNS = {
    "collection": "zz_collect",
    "product_lifecycle": "zz_plcycle",
    "fabric_family": "zz_fabfam",
    "choice_family": "zz_colfam",
    "plan_org": "zz_planorg1",
    "masterstyle": "zz_ptrnfmly",
    "color_marketing": "zz_cmname",
    "primary_prod_office": "zz_prmpoffic",
}
# The ticket has no export column, but its rows fan out like those of any other attribute.
EXPORTED_ATTRIBUTES = {
    name: col for name, col in CODED_ATTRIBUTES.items() if col != "ticket"
}
# All characteristics and master data sources that the facets read.
CHARACTERISTICS = (MARKETPLACE, STYLE_LIFECYCLE, SIZE, *CODED_ATTRIBUTES)
MASTER_SOURCES = ("mamt", "makt", "artmas", "price")


@dataclass(frozen=True)
class Facet:
    """A lookup of distinct counted `rows`, joined to articles on the column `key`.

    An article without a match is dropped if the facet is `required`, and gets nulls otherwise.
    `source` is the table used to detect hot keys, unless a code list bounds the rows per key.
    """

    key: str
    rows: DataFrame
    source: DataFrame | None = None
    required: bool = False

    def combinations(self) -> DataFrame:
        """Return the distinct value combinations per key as counted rows."""
        return self.rows

    def unfolded(self, articles: DataFrame) -> DataFrame:
        """Return one row per combination, given articles already joined to `combinations`."""
        return articles

    def least(self) -> DataFrame:
        """Return one row per key, with the minimum of each value column."""
        value_columns = [
            name for name in self.rows.columns if name not in (self.key, COPIES)
        ]
        return self.rows.groupBy(self.key).agg(
            F.lit(1).alias(COPIES), *(F.min(name).alias(name) for name in value_columns)
        )

    def totals(self) -> DataFrame:
        """Return one row per key, with its total `copies` and number of distinct `variants`."""
        return self.rows.groupBy(self.key).agg(
            F.sum(COPIES).alias(COPIES), F.count("*").alias("variants")
        )


class AttributeFacet(Facet):
    """A facet of all coded attributes from `attributes.distinct_values`: one join instead of seven.

    Its results also include `decoded_attributes`, the number of attributes decoded per article.
    """

    def combinations(self) -> DataFrame:
        """Return one row per article, with an array per attribute. Code lists bound array sizes."""
        value_arrays = _aggregate_per_attribute(
            f"collect_list(struct(attribute_value, {COPIES}))"
        )
        unexported = CODED_ATTRIBUTES.keys() - EXPORTED_ATTRIBUTES.keys()
        return self._summarised(
            unexported,
            *(
                f"{value_arrays[name]} AS {col}"
                for name, col in EXPORTED_ATTRIBUTES.items()
            ),
        )

    def unfolded(self, articles: DataFrame) -> DataFrame:
        """Explode the arrays, repartitioning halfway to spread each article across tasks."""
        columns = list(EXPORTED_ATTRIBUTES.values())
        for index, column in enumerate(columns):
            if index == len(columns) // 2:
                articles = articles.repartition(
                    estimate_task_count(articles), self.key, *columns[:index]
                )
            articles = articles.withColumn(column, F.explode_outer(column))
        copies_sql = " * ".join(
            [COPIES, *(f"coalesce({column}.{COPIES}, 1)" for column in columns)]
        )
        values = {column: F.col(f"{column}.attribute_value") for column in columns}
        return articles.withColumns({COPIES: F.expr(copies_sql), **values})

    def least(self) -> DataFrame:
        min_values = attributes.side_by_side(self.rows)
        return with_unit_copies(
            min_values.select(self.key, *EXPORTED_ATTRIBUTES.values())
        )

    def totals(self) -> DataFrame:
        counts = _aggregate_per_attribute("count(*)")
        variants_sql = " * ".join(
            f"greatest({counts[name]}, 1)" for name in EXPORTED_ATTRIBUTES
        )
        return self._summarised(CODED_ATTRIBUTES, f"{variants_sql} AS variants")

    def _summarised(
        self, attribute_names: Iterable[str], *aggregates: str
    ) -> DataFrame:
        """Aggregate per article; `copies` is the product of the row counts of `attribute_names`."""
        counts = _aggregate_per_attribute("count(*)")
        copies = _aggregate_per_attribute(f"sum({COPIES})")
        num_decoded_sql = " + ".join(f"least({count}, 1)" for count in counts.values())
        product_sql = " * ".join(
            f"coalesce({copies[name]}, 1)" for name in attribute_names
        )
        agg_exprs = (
            f"{num_decoded_sql} AS decoded_attributes",
            f"{product_sql} AS {COPIES}",
            *aggregates,
        )
        return self.rows.groupBy(self.key).agg(*map(F.expr, agg_exprs))


def build_style_text_facets(master: DataFrame) -> list[Facet]:
    """Build the style's short text and description facets. Both are required for export."""
    return [
        replace(
            _build_facet(get_english_texts(master, source), "zz_style", **columns),
            required=True,
        )
        for source, columns in (
            ("mamt", {"product_short_desc": "maktm"}),
            ("makt", {"generic_desc": "maktx"}),
        )
    ]


def build_dimension_facets(codes: DataFrame) -> list[Facet]:
    """Build the sub-brand and product hierarchy facets.

    The subclass and colour lookups add no columns, but duplicate codes still fan out the rows.
    The export looks up the colour twice, so its counts are squared.
    """
    subclass = F.col("zz_subclass")
    hierarchy = filter_by_source(codes, "hierarchy").withColumn(
        "zz_subclass1", subclass
    )
    colors = count_copies(
        filter_by_source(codes, "color"), F.col("zz_color").alias("zz_choice")
    )
    subbrands = filter_by_source(codes, "subbrand")
    return [
        _build_facet(
            subbrands, "zz_subrand1", subbrand="zz_subrand1", subbrand_descr="descr"
        ),
        _build_facet(hierarchy, "zz_subclass1", **HIERARCHY_COLUMNS),
        _build_facet(filter_by_source(codes, "subclass"), "zz_subclass1"),
        Facet("zz_choice", colors.withColumn(COPIES, F.col(COPIES) * F.col(COPIES))),
    ]


def build_size_facet(characteristics: DataFrame, codes: DataFrame) -> Facet:
    """Build the size label facet. The label is null for sizes missing from the code list."""
    sizes = characteristics.filter(is_size()).selectExpr(
        "objek_trim AS matnr", "atwrt AS zz_size"
    )
    label = concat_non_null("zz_size1", "zz_size2").alias("size_us")
    labels = count_copies(filter_by_source(codes, "size"), "zz_size", label)
    labelled = join_counted(with_unit_copies(sizes), labels, "zz_size", "left")
    return Facet("matnr", sum_copies(labelled, "matnr", "size_us"))


def build_status_facets(characteristics: DataFrame) -> list[Facet]:
    """Build facets for the marketplace `listed` flag and the style's lifecycle stage."""
    is_listed = F.col("atwrt").eqNullSafe(LISTED)
    return [
        _build_facet(
            get_characteristic_values(characteristics, MARKETPLACE),
            "matnr",
            listed=is_listed,
        ),
        _build_facet(
            get_characteristic_values(characteristics, STYLE_LIFECYCLE),
            "matnr",
            style_lifecycle="atwrt",
        ),
    ]


def market_place() -> Column:
    """Map the `listed` column from `build_status_facets` to the exported YES/NO value."""
    return F.when(F.col("listed"), "YES").otherwise("NO").alias("market_place")


def build_merchandising_facets(master: DataFrame, codes: DataFrame) -> list[Facet]:
    """Build the merchandising facet, with master style lookup fan-out, and the ticket price facet."""
    records = filter_by_source(master, "artmas").withColumn(
        "code", trimmed("zz_ptrnfmly")
    )
    master_styles = count_copies(
        filter_by_source(codes, "masterstyle"), F.col("zz_ptrnfmly").alias("code")
    )
    joined = join_counted(with_unit_copies(records), master_styles, "code", "left")
    columns = (
        F.col(source).alias(name) for name, source in MERCHANDISING_COLUMNS.items()
    )
    return [
        Facet("matnr", sum_copies(joined, "matnr", *columns), source=records),
        _build_facet(get_active_prices(master), "matnr", ticket_price="ticket_price"),
    ]


def build_attribute_facet(characteristics: DataFrame, codes: DataFrame) -> Facet:
    """Build the facet of decoded attributes."""
    return AttributeFacet("matnr", attributes.distinct_values(characteristics, codes))


def build_export_facets(
    characteristics: DataFrame, master: DataFrame, codes: DataFrame
) -> list[Facet]:
    """Build all export facets. Those keyed by `matnr` are adjacent so they share one shuffle."""
    return [
        *build_style_text_facets(master),
        *build_dimension_facets(codes),
        build_size_facet(characteristics, codes),
        *build_status_facets(characteristics),
        *build_merchandising_facets(master, codes),
        build_attribute_facet(characteristics, codes),
    ]


def with_combinations(articles: DataFrame, facets: Iterable[Facet]) -> DataFrame:
    """Return one counted row per article and combination of facet values."""
    combined = with_unit_copies(articles)
    for facet in facets:
        combined = facet.unfolded(
            _join_facet(combined, facet, facet.combinations(), articles)
        )
    return combined


def with_min_values(articles: DataFrame, facets: Iterable[Facet]) -> DataFrame:
    """Return one row per article, with each column's minimum across its combinations."""
    combined = with_unit_copies(articles)
    for facet in facets:
        combined = _join_facet(combined, facet, facet.least(), articles)
    return combined.drop(COPIES)


def with_totals(articles: DataFrame, facets: Iterable[Facet]) -> DataFrame:
    """Return one row per article, with total (`copies`) and distinct (`variants`) combinations."""
    combined = with_unit_copies(articles).withColumn(
        "variants", F.lit(1).cast("bigint")
    )
    for facet in facets:
        totals = facet.totals().withColumnRenamed("variants", "_variants")
        variants = F.col("variants") * F.coalesce("_variants", F.lit(1))
        combined = _join_facet(combined, facet, totals, articles)
        combined = combined.withColumn("variants", variants).drop("_variants")
    return combined


def count_selection_copies() -> Column:
    """Return how many times the export repeats each combination, given an article's `selections`.

    Each selection emits the article once and also repeats each of its decoded attributes.
    """
    factors = (
        f"if(decoded_attributes > {n}, selections, 1)"
        for n in range(len(CODED_ATTRIBUTES))
    )
    return F.expr(" * ".join(["selections", *factors]))


def _aggregate_per_attribute(aggregate: str) -> dict[str, str]:
    """Map each coded attribute to the SQL `aggregate` filtered to that attribute."""
    return {
        name: f"{aggregate} FILTER (WHERE attribute_name = '{name}')"
        for name in CODED_ATTRIBUTES
    }


def _build_facet(df: DataFrame, key: str, **columns: Column | str) -> Facet:
    projected = df.select(key, *columns.values()).toDF(key, *columns)
    return Facet(key, count_copies(projected, *projected.columns), source=projected)


def _join_facet(
    combined: DataFrame, facet: Facet, lookup: DataFrame, articles: DataFrame
) -> DataFrame:
    how = "inner" if facet.required else "left"
    return join_counted(
        combined, lookup, facet.key, how, like=articles, lookup_like=facet.source
    )
