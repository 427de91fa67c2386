"""Classes of similar documents, found from any kind of MinHash signature.

1. Documents with the same shingle set collapse into one node, however many they are.
2. Signatures are cut into bands. Nodes that agree in a band share a bucket, and each is paired
   with the bucket's lowest node only. A hub and its partners form a *star*, so a node adds at most
   one candidate pair for each band.
3. Candidates are confirmed on their full shingle sets.
4. Two members of a star can resemble each other although the hub resembles neither. So a star
   whose members are not yet known to be connected is searched exactly, in tiles of bounded size
   that emit only the links needed to connect them. A large star is first rid of the members that
   have too many shingles of their own to resemble any other, as with a shared boilerplate passage.
5. The classes are the connected components of the confirmed links.

No link is false, and two similar documents end up apart only if they share no band.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from merchfeed.llm.frames import map_chunks
from merchfeed.llm.shingles import (
    Ragged,
    matrix_to_arrow,
    mix64,
    random_bits,
    build_shingle_sets,
)
from merchfeed.operators.components import connected_components
from merchfeed.operators.joins import join_lookup
from merchfeed.sources.workspace import materialize, workspace

# Bands are as long as they can be while a pair right at the threshold is missed this rarely.
MISS_RATE = 1e-5
# A tile holds two blocks. A block weighs its shingles, plus a fixed amount for each node.
BLOCK_WEIGHT = 1 << 19
NODE_WEIGHT = 1024

SignatureFunction = Callable[[Ragged], np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are similar if the Jaccard index of their word shingles reaches `threshold`.

    Words are separated by ASCII white space, and A to Z count as lower case. A text with fewer
    than `shingle_words` words is one shingle. Shingles are compared by 64-bit hashes.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"{self} needs at least one word and a threshold in (0, 1]"
            )

    def holds(self, shared, total):
        """Whether sets with `total` elements together, `shared` of them in both, are similar.

        The test is in whole numbers, and works on numpy arrays and on columns.
        """
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return shared * ratio.denominator >= (total - shared) * ratio.numerator

    def may_hold(self, shareable, size, smallest):
        """Whether a set with `shareable` of its `size` elements in others can be similar to one.

        None of the others has fewer than `smallest` elements.
        """
        return self.holds(shareable, size + shareable) & self.holds(
            shareable, size + smallest
        )

    def band_length(self, signature_length: int) -> int:
        """The longest band that keeps within `MISS_RATE`."""
        lengths = np.arange(1, signature_length + 1)
        missed = (1 - self.threshold**lengths) ** (signature_length // lengths)
        return int(lengths[missed <= MISS_RATE].max(initial=1))


def cluster_similar_texts(
    texts: DataFrame, sign: SignatureFunction, similarity: SimilarityConfig
) -> DataFrame:
    """`id`, `n_shingles` and `component_id`, the lowest id reachable, for rows of `id` and `text`.

    Ids must be unique, and rows without one are left out. `sign` turns shingle sets into a matrix
    with one signature in each row.
    """
    texts = texts.filter("id IS NOT NULL")
    with workspace(texts.sparkSession) as outside:
        sketches = materialize(_compute_sketches(texts, sign, similarity))
        nodes = materialize(
            sketches.filter("size > 0")
            .groupBy("digest", "size")
            .agg(F.min("id").alias("node"), F.first("buckets").alias("buckets"))
        )
        stars = materialize(_build_candidate_stars(nodes))
        sets = materialize(_compute_candidate_shingles(texts, stars, similarity))
        spokes = materialize(_verify_candidate_pairs(stars, sets, similarity))
        rims = _link_star_members(stars, spokes, sets, similarity)
        lowest = _label_components(spokes.union(rims).toDF("left", "right"))
        classes = nodes.join(lowest, "node", "left").select(
            "digest", F.coalesce("lowest", "node").alias("lowest")
        )
        members = sketches.select("id", "size", "digest")
        result = join_lookup(members, materialize(classes), "digest", "left").select(
            "id",
            F.col("size").alias("n_shingles"),
            F.coalesce("lowest", "id").alias("component_id"),
        )
        return materialize(result, outside)


def _compute_sketches(
    texts: DataFrame, sign: SignatureFunction, similarity: SimilarityConfig
) -> DataFrame:
    """The `size` and `digest` of each text's shingle set, and the `buckets` of its bands."""

    def sketch(chunk: pa.Array) -> pa.Array:
        sets = build_shingle_sets(chunk, similarity.shingle_words)
        signatures = sign(sets)
        length = similarity.band_length(signatures.shape[1])
        used = signatures.shape[1] // length * length
        placed = mix64(signatures[:, :used] + random_bits(used, seed=0))
        buckets = placed.reshape(len(chunk), -1, length).sum(axis=2)
        digests = pa.array(
            [xxh3_128_digest(values) for values in sets.lists()], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [pa.array(sets.counts), digests, matrix_to_arrow(buckets)],
            ["size", "digest", "buckets"],
        )

    sketched = map_chunks(
        F.col("text"), sketch, "size long, digest binary, buckets array<long>"
    )
    return texts.select("id", sketched.alias("sketch")).select("id", "sketch.*")


def _build_candidate_stars(nodes: DataFrame) -> DataFrame:
    """Each `node`, with its `size`, beside the `hub` of every bucket that it shares."""
    entries = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("n")
    )
    hubs = materialize(buckets.filter("n > 1").drop("n"))
    return (
        join_lookup(entries, hubs, "bucket")
        .filter("node != hub")
        .drop("bucket")
        .distinct()
    )


def _compute_candidate_shingles(
    texts: DataFrame, stars: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """The `shingles` of the nodes in stars. Storing all sets would take more room than the text."""

    def shingle(chunk: pa.Array) -> pa.Array:
        return build_shingle_sets(chunk, similarity.shingle_words).to_arrow()

    wanted = materialize(
        stars.select(F.explode(F.array("hub", "node")).alias("id")).distinct()
    )
    shingles = map_chunks(F.col("text"), shingle, "array<long>")
    return (
        texts.join(wanted, "id", "semi").select("id", shingles).toDF("node", "shingles")
    )


def _verify_candidate_pairs(
    stars: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """The pairs of `hub` and `node` that are similar."""
    pairs = join_lookup(
        stars.join(sets, "node"), sets.toDF("hub", "others"), "hub", like=stars
    )
    shared = F.size(F.array_intersect("shingles", "others")).cast("long")
    similar = similarity.holds(shared, F.col("size") + F.size("others"))
    return pairs.filter(similar).select("hub", "node")


def _link_star_members(
    stars: DataFrame, spokes: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Enough links to connect every two similar members of a star."""

    def link(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, similarity)

    # Nodes with the same label are known to be connected.
    labels = spokes.groupBy("node").agg(F.min("hub").alias("label"))
    members = stars.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    members = materialize(members)
    unsettled = materialize(_find_unresolved_stars(members))
    if not (crowded := unsettled.filter("fringe_blocks > 1")).isEmpty():
        members = materialize(_prune_isolated_nodes(members, crowded, sets, similarity))
        unsettled = materialize(_find_unresolved_stars(members))
    tiles = (
        _assign_blocks(members, unsettled)
        .join(sets, "node")
        .select("*", F.inline("tiles"))
    )
    kind = stars.schema["node"].dataType.simpleString()
    grouped = tiles.drop("tiles").groupBy("hub", "low", "high")
    return grouped.applyInArrow(link, f"hub {kind}, node {kind}")


def _find_unresolved_stars(members: DataFrame) -> DataFrame:
    """The stars with several labels. The heaviest is the `core`, and the others are its fringe."""
    labels = members.groupBy("hub", "label").agg(
        F.sum(F.col("size") + NODE_WEIGHT).alias("weight"),
        F.min("size").alias("smallest"),
    )
    stars = labels.groupBy("hub").agg(
        F.max(F.struct("weight", "label"))["label"].alias("core"),
        F.ceil(F.max("weight") / BLOCK_WEIGHT).alias("core_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / BLOCK_WEIGHT).alias(
            "fringe_blocks"
        ),
        F.min("smallest").alias("smallest"),
    )
    return stars.filter("fringe_blocks > 0")


def _prune_isolated_nodes(
    members: DataFrame,
    crowded: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Drop from the `crowded` stars the nodes that cannot be similar to any other in them."""
    marked = join_lookup(members, crowded.select("hub", "smallest"), "hub", "left")
    crowd = sets.join(marked.filter("smallest IS NOT NULL"), "node", "semi")
    holders = crowd.select("node", F.explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unique = holders.agg(F.min("node").alias("node"), F.count("*").alias("n")).filter(
        "n = 1"
    )
    counted = marked.join(unique.groupBy("node").count(), "node", "left")
    size = F.col("size")
    viable = similarity.may_hold(size - F.col("count"), size, F.col("smallest"))
    # Shingles were counted in crowded stars only, which says nothing about a node's other stars.
    return counted.filter(F.isnull("smallest") | ~viable.eqNullSafe(False)).select(
        *members.columns
    )


def _assign_blocks(members: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Give the members of unsettled stars a `block`, and the `tiles` that it is in.

    Blocks of the core meet the blocks of the fringe but not each other, so a huge group of near
    copies with a few strays costs no more than its size.
    """
    in_core = F.col("label") == F.col("core")
    draw = F.xxhash64("node")
    core = F.col("core_blocks")
    fringe = F.col("fringe_blocks")
    block = F.when(in_core, fringe + F.pmod(draw, core)).otherwise(F.pmod(draw, fringe))
    met = F.sequence(F.lit(0), F.when(in_core, fringe).otherwise(fringe + core) - 1)
    tiles = F.transform(
        F.array_remove(met, F.col("block")),
        lambda other: F.struct(
            F.least("block", other).alias("low"),
            F.greatest("block", other).alias("high"),
        ),
    )
    placed = join_lookup(members, unsettled, "hub").withColumn("block", block)
    return placed.select("hub", "node", "label", "block", tiles.alias("tiles"))


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Let each node of the lower block be hub in turn, with one link to each label it reaches."""
    sets = Ragged.from_arrow(tile["shingles"].combine_chunks())
    _, codes, occurrences = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_common = occurrences[codes] > 1
    at_most = np.add.reduceat(is_common, sets.starts)
    viable = similarity.may_hold(at_most, sets.counts, sets.counts.min())
    common = Ragged(codes[is_common & viable[sets.owners]], at_most[viable])
    tile = tile.drop_columns("shingles").filter(viable)
    sizes = sets.counts[viable]

    labels = np.unique(tile["label"].to_numpy(), return_inverse=True)[1]
    own = common.lists()
    starts = common.starts
    links = []
    for hub in np.flatnonzero(tile["block"].to_numpy() == tile["low"].to_numpy()):
        apart = labels != labels[hub]
        if not apart.any():
            break
        in_hub = np.zeros(len(occurrences), bool)
        in_hub[own[hub]] = True
        shared = np.add.reduceat(in_hub[common.values], starts)
        similar = np.flatnonzero(apart & similarity.holds(shared, sizes + sizes[hub]))
        reached, firsts = np.unique(labels[similar], return_index=True)
        labels[np.isin(labels, reached)] = labels[hub]
        links += [(hub, node) for node in similar[firsts]]
    hubs, nodes = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"hub": tile["node"].take(hubs), "node": tile["node"].take(nodes)})


def _label_components(links: DataFrame) -> DataFrame:
    """The `lowest` node in the component of each linked `node`."""
    components = connected_components(links)
    lowest = components.groupBy("component").agg(F.min("node").alias("lowest"))
    return join_lookup(components, lowest, "component").drop("component")
