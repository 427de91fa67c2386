"""Entity resolution for design ids and generic numbers that refer to the same style."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchfeed.functions.cells import ROW_KEY, is_in_fields
from merchfeed.functions.text import trimmed
from merchfeed.operators.components import connected_components
from merchfeed.operators.joins import join_lookup
from merchfeed.operators.sizing import materialize_if_large
from merchfeed.vocabulary import GENERIC_FIELD, STYLE_FIELD


def resolve_style_identities(cells: DataFrame) -> DataFrame:
    """Return every `plm` and `generic` code with its group's id (the smallest member) and size.

    Each workbook row links its design ids to its generic numbers. Groups are the connected
    components of the resulting graph.
    """
    kind = F.when(is_in_fields(STYLE_FIELD), "plm").otherwise("generic")
    code_cells = cells.filter(is_in_fields(STYLE_FIELD, GENERIC_FIELD))
    code_cells = code_cells.select(
        *ROW_KEY, kind.alias("kind"), trimmed("fieldvalue").alias("code")
    ).dropna()
    row_nodes = materialize_if_large(code_cells).withColumn(
        "node", F.concat_ws(":", "kind", "code")
    )

    # Linking each code in a row to one anchor node gives the same components as linking all pairs.
    anchors = (
        row_nodes.groupBy(*ROW_KEY)
        .agg(
            F.min("node").alias("right"),
            (F.min("kind") != F.max("kind")).alias("has_both"),
        )
        .filter("has_both")
    )
    edges = join_lookup(row_nodes, anchors, ROW_KEY).select(
        F.col("node").alias("left"), "right"
    )

    codes = row_nodes.select("node", "kind", "code").distinct()
    codes = codes.join(connected_components(edges), "node", "left")
    codes = materialize_if_large(
        codes.withColumn("component", F.coalesce("component", "node"))
    )
    groups = codes.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_lookup(codes, groups, "component").select(
        "kind", "code", "group_id", "group_size"
    )
