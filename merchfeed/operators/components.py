"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges nodes into a neighbour chosen by hash, shrinking every component by a constant
factor on average. A chain of n nodes takes about log n iterations, each smaller than the last.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchfeed.operators.joins import join_lookup
from merchfeed.operators.sizing import materialize_if_large
from merchfeed.sources.workspace import materialize, workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` linked to another by undirected edges (`left`, `right`).

    A component's ID is the ID of one of its nodes.
    """
    spark = edges.sparkSession
    with workspace(spark) as outer_workspace:
        edges, merge_history = _simplify_edges(edges), []
        for seed in count():
            targets = materialize(_find_merge_targets(edges, seed))
            merge_history.append(targets)
            relabelled = _relabel_nodes(
                _relabel_nodes(edges, "left", targets), "right", targets, like=edges
            )
            edges = _simplify_edges(relabelled)
            if edges.isEmpty():
                break
        labels = merge_history.pop()
        while merge_history:
            labels = _relabel_nodes(
                merge_history.pop(), "target", materialize_if_large(labels)
            )
        return materialize(
            labels.select("node", F.col("target").alias("component")), outer_workspace
        )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, and materialize the result."""
    non_loop_edges = edges.filter(F.col("left") != F.col("right"))
    canonical_edges = non_loop_edges.select(
        F.least("left", "right"), F.greatest("left", "right")
    )
    return materialize(canonical_edges.toDF("left", "right").distinct())


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours; pointer-jump once."""
    min_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(endpoint, F.lit(seed)).alias("hash"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in ("left", "right")
        )
    )
    endpoints = edges.select(
        F.explode(F.array("left", "right")).alias("node"), min_endpoint.alias("lower")
    )
    targets = materialize_if_large(
        endpoints.groupBy("node").agg(F.min("lower")["node"].alias("target"))
    )
    return _relabel_nodes(targets, "target", targets)


def _relabel_nodes(
    df: DataFrame, column: str, targets: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Replace the nodes in `column` with their merge targets, leaving unmapped nodes unchanged."""
    mapping = targets.select("node", "target").toDF(column, "_next")
    joined = join_lookup(df, mapping, column, "left", like)
    return joined.withColumn(column, F.coalesce("_next", column)).drop("_next")
