"""Mix sources according to target weights and distribute the rows across shuffled shards.

A seeded hash gives each document a sort key in [0, 1), the `place` column. Each source is read in
that order, over multiple epochs if needed, until it reaches its target. This stream is split into
blocks, whose count is the source's quota. A binary tree over the shards splits all quotas using
multivariate hypergeometric sampling, so shards get equal numbers of blocks, sources keep their
exact quotas, and each shard's composition matches a global shuffle of all blocks. Each shard then
takes its own range of a permutation of every source's blocks and shuffles its rows. No step sorts
or collects an entire source.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count
from math import ceil, gcd, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchfeed.llm.shingles import concat_ranges
from merchfeed.sources.workspace import materialize, workspace

# Targets are computed on the driver and broadcast, one row per source.
MAX_SOURCES = 200_000
# NumPy's sampler requires fewer than 10**9 items, so larger mixes use larger blocks.
MAX_BLOCKS = 10**8

Source = str | None
Weights = Mapping[Source, float]


@dataclass(frozen=True)
class MixConfig:
    """Sampling and sharding settings. Sizes use the same unit as the document sizes."""

    share: float = 1.0
    max_epochs: int = 3
    block_size: int = 1 << 13
    shard_size: int = 1 << 21
    seed: int = 0


@dataclass(frozen=True)
class MixResult:
    """The mixed `rows`, and a `sources` summary with `source_size` and `target` per `source`."""

    rows: DataFrame
    sources: DataFrame


def count_words(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def allocate_capped_targets(
    sizes: Mapping[Source, int], weights: Weights, total: Fraction, max_epochs: int
) -> dict[Source, Fraction]:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size.

    Any excess is redistributed among the remaining sources.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        uncapped_target = total * active_weights[source] / remaining_weight
        targets[source] = min(uncapped_target, Fraction(max_epochs * sizes[source]))
        total = total - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    size: Column,
    config: MixConfig = MixConfig(),
    id_col: str = "doc_id",
    source_col: str = "source",
) -> MixResult:
    """Sample `config.share` of the total `size` of `docs`, weighted by source.

    `weights` may be a callable that receives the sorted source names, with null last. The output
    has one row per sampled copy of a document, with the columns of `docs` plus `epoch`, `shard`
    and `position` within the shard, which overwrite existing columns of those names. Documents are
    never split, so a source may miss its target by up to half its largest document. Copy counts
    within a source differ by at most one. The result is deterministic for the same rows and seed.

    Null is treated as a regular source, and sources with no weight or size contribute no rows.
    Null or negative sizes count as 0. Rows of a source that share an id, including a null id, all
    count and are sampled together. Empty input produces an empty mix. Raises `ValueError` if there
    are more than `MAX_SOURCES` sources.
    """
    spark, doc_id = docs.sparkSession, F.col(id_col)
    hashed_docs = docs.select(
        F.struct("*").alias("row"),
        # Wrap the join key in a struct to make the join null-safe.
        F.struct(F.col(source_col).cast("string").alias("name")).alias("source"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        (
            F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(config.seed)), 12) / 2**52
        ).alias("place"),
    )
    with workspace(spark) as parent_workspace:
        doc_metadata = materialize(hashed_docs.drop("row"))
        sources = materialize(
            _compute_source_targets(doc_metadata, weights, config), parent_workspace
        )
        sampling_plan = materialize(
            _with_cutoffs_and_quotas(doc_metadata, sources), parent_workspace
        )
        quotas = dict(sampling_plan.select("number", "quota").collect())
        total = sampling_plan.agg(F.sum("target")).first()[0] or 1
        num_shards = ceil(total / config.shard_size)
        blocks = materialize(
            assign_blocks_to_shards(spark, quotas, num_shards, config.seed),
            parent_workspace,
        )

    num_copies = F.col("epochs") + (F.col("place") <= F.col("last_place")).cast("int")
    sampled = hashed_docs.join(F.broadcast(sampling_plan), "source").filter(
        num_copies > 0
    )
    repeated = sampled.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), num_copies - 1))
    )
    block = F.col("epoch") * F.col("blocks") + F.floor(F.col("place") * F.col("blocks"))
    sharded = repeated.withColumn("block", block).join(blocks, ["number", "block"])
    shuffle_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("place", "epoch", "number")
    )
    added_columns = {
        "epoch": F.col("epoch"),
        "shard": F.col("shard"),
        "position": F.row_number().over(shuffle_window) - 1,
    }
    row = F.col("row")
    for name, value in added_columns.items():
        row = row.withField(name, value)
    return MixResult(
        sharded.select(row.alias("row")).select("row.*"),
        sources.select(F.col("source.name").alias("source"), "source_size", "target"),
    )


def _compute_source_targets(
    doc_metadata: DataFrame, weights: Weights | Callable, config: MixConfig
) -> DataFrame:
    """Compute each source's target as full `epochs` plus `remainder`, and `blocks` per epoch."""
    stats = (
        doc_metadata.groupBy("source.name")
        .agg(F.sum("size"), F.count("*"))
        .take(MAX_SOURCES + 1)
    )
    if len(stats) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    stats.sort(key=lambda row: (row.name is None, row.name or ""))
    sizes = {name: size for name, size, _ in stats}
    total = Fraction(config.share) * sum(sizes.values())
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = allocate_capped_targets(sizes, weights, total, config.max_epochs)
    block_size = max(config.block_size, ceil(total / MAX_BLOCKS))
    columns = {
        "source": pa.array(
            [{"name": name} for name in sizes], pa.struct({"name": pa.string()})
        ),
        "number": np.arange(len(stats)),
        "source_size": np.array(list(sizes.values()), np.int64),
        "target": np.array(list(targets.values()), float),
        "epochs": np.array(
            [targets[name] // (sizes[name] or 1) for name in sizes], np.int32
        ),
        "remainder": np.array(
            [targets[name] % (sizes[name] or 1) for name in sizes], float
        ),
        "blocks": np.array(
            [ceil(size / block_size) for size in sizes.values()], np.int64
        ),
        "slices": np.array([isqrt(row_count) for _, _, row_count in stats], np.int64),
    }
    return doc_metadata.sparkSession.createDataFrame(pa.table(columns))


def _with_cutoffs_and_quotas(doc_metadata: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each source's partial-epoch cutoff (`last_place`) and block `quota`.

    A source with n documents is aggregated into about sqrt(n) slices. Only the slice containing
    the cutoff needs a cumulative sum over individual sort keys.
    """
    sliced = doc_metadata.join(F.broadcast(sources), "source").select(
        "number", "remainder", "place", "size", F.expr("floor(place * slices) AS slice")
    )

    def compute_remaining_size(order_col: str) -> Column:
        cumulative_size = F.sum("size").over(
            Window.partitionBy("number").orderBy(order_col)
        )
        return F.col("remainder") - cumulative_size + F.col("size")

    slice_totals = sliced.groupBy("number", "remainder", "slice").agg(
        F.sum("size").alias("size")
    )
    cutoff_slices = slice_totals.withColumn(
        "remainder", compute_remaining_size("slice")
    )
    cutoff_slices = cutoff_slices.filter("remainder > 0 AND remainder <= size").drop(
        "size"
    )
    slice_rows = sliced.drop("remainder").join(
        F.broadcast(cutoff_slices), ["number", "slice"]
    )
    key_totals = slice_rows.groupBy("number", "remainder", "place").agg(
        F.sum("size").alias("size")
    )
    # Sort keys are multiples of 2**-52, so half a step below the minimum excludes the whole slice.
    cutoff = F.coalesce(
        F.max(F.when(F.col("remainder") > F.col("size") / 2, F.col("place"))),
        F.min("place") - 2.0**-53,
    )
    by_source = key_totals.withColumn(
        "remainder", compute_remaining_size("place")
    ).groupBy("number")
    sampling_plan = sources.join(
        by_source.agg(cutoff.alias("last_place")), "number", "left"
    )
    partial_epoch_blocks = F.greatest(
        F.floor(F.col("last_place") * F.col("blocks")) + 1, F.lit(0)
    )
    quota = F.col("epochs") * F.col("blocks") + partial_epoch_blocks
    return (
        sampling_plan.filter("target > 0")
        .fillna({"last_place": -1.0})
        .withColumn("quota", quota)
    )


def assign_blocks_to_shards(
    spark: SparkSession, quotas: Mapping[int, int], num_shards: int, seed: int
) -> DataFrame:
    """Assign a `shard` to every `block` within the quota of each source `number`.

    Each task traverses only the branches of the tree that lead to its own shards.
    """
    source_ids = np.array(sorted(quotas), np.int64)
    sizes = np.array([quotas[source_id] for source_id in source_ids], np.int64)
    # A stride coprime with the quota visits each block exactly once.
    shifts, initial_strides = np.random.default_rng(seed).integers(
        1, 1 << 30, (2, len(sizes))
    )
    strides = np.array(
        [_find_next_coprime(*pair) for pair in zip(initial_strides, sizes)], np.int64
    )

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids = batch["id"].to_numpy()
            for shard, offsets, counts in _split_draws(
                range(num_shards), shard_ids, 0 * sizes, sizes, seed
            ):
                source_idx = np.repeat(np.arange(len(sizes)), counts)
                block_ids = (
                    concat_ranges(offsets, counts) * strides[source_idx]
                    + shifts[source_idx]
                ) % sizes[source_idx]
                columns = [
                    source_ids[source_idx],
                    block_ids,
                    np.full(len(block_ids), shard),
                ]
                yield pa.record_batch(columns, ["number", "block", "shard"])

    return spark.range(num_shards).mapInArrow(
        assign_blocks, "number long, block long, shard long"
    )


def _find_next_coprime(start: int, size: int) -> int:
    return next(stride for stride in count(int(start)) if gcd(stride, size or 1) == 1)


def _split_draws(
    shards: range,
    requested: np.ndarray,
    offsets: np.ndarray,
    counts: np.ndarray,
    seed: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Recursively split each source's `counts` draws, starting at `offsets`, across `shards`.

    Yields `(shard, offsets, counts)` for the `requested` shards only. Each node is seeded by its
    position in the tree, so tasks get consistent results without coordination.
    """
    if not len(requested) or not counts.any():
        return
    if len(shards) == 1:
        yield shards.start, offsets, counts
        return
    left = shards[: len(shards) // 2]
    right = shards[len(shards) // 2 :]
    rng = np.random.default_rng([seed, shards.start, shards.stop])
    left_counts = rng.multivariate_hypergeometric(
        counts, counts.sum() * len(left) // len(shards)
    )
    yield from _split_draws(
        left, requested[requested < right.start], offsets, left_counts, seed
    )
    yield from _split_draws(
        right,
        requested[requested >= right.start],
        offsets + left_counts,
        counts - left_counts,
        seed,
    )
