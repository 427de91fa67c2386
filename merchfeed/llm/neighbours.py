"""Approximate maximum inner product search using multi-index hashing.

Vectors are encoded as binary codes using rotations learned by iterative quantisation (Gong and
Lazebnik, CVPR 2011). A code is split into m substrings, each with its own hash table. Two codes
that differ in fewer than m(r + 1) bits differ in at most r bits of some substring, so probing all
tables within r bits finds every code within that radius (Norouzi, Punjani and Fleet, CVPR 2012).
The radius grows until it contains enough candidates, which are then re-ranked by exact score. The
number of candidates is calibrated against brute-force search on a sample.

The index is sharded by id and the queries are split into blocks, which bounds task memory and
avoids skew from duplicate vectors.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchfeed.llm.frames import sample_by_hash, map_chunks, deduplicate_by_id
from merchfeed.llm.shingles import matrix_to_arrow, concat_ranges
from merchfeed.sources.workspace import materialize, workspace

# Probing is cheapest when a table has about as many buckets as its shard has rows.
SUBSTRINGS, SUBSTRING_BITS = 12, 14
SHARD_ROWS = 1 << SUBSTRING_BITS
BUCKET_SLOTS = 4
QUERIES_PER_BLOCK = 16_384
ROTATION_STEPS = 15
TRIAL_QUERIES = 256


@dataclass(frozen=True)
class Coder:
    """Encodes vectors as binary codes packed into `SUBSTRINGS` integers.

    Indexed vectors are mapped onto a sphere by adding one coordinate, which reduces maximum inner
    product search to finding the smallest angle (Neyshabur and Srebro, ICML 2015).
    """

    radius: float
    centre: np.ndarray
    planes: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int) -> "Coder":
        """Learn enough rotations of the sample's principal axes to fill the code length."""
        radius = np.linalg.norm(sample, axis=1).max()
        num_bits = SUBSTRINGS * SUBSTRING_BITS
        augmented = _augment_to_unit_norm(sample / radius)
        centred = augmented - augmented.mean(axis=0)
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -num_bits:]
        projected = centred @ axes
        rng = np.random.default_rng(seed)
        planes = []
        for _ in range(ceil(num_bits / axes.shape[1])):
            rotation = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2)).Q
            for _ in range(ROTATION_STEPS):
                u, _, vh = np.linalg.svd(
                    projected.T @ np.copysign(1.0, projected @ rotation)
                )
                rotation = u @ vh
            planes.append(axes @ rotation)
        return cls(radius, augmented.mean(axis=0), np.hstack(planes)[:, :num_bits])

    def encode(self, vectors: np.ndarray, as_queries: bool = False) -> np.ndarray:
        """Return each vector's code substrings. Queries are normalised to unit length."""
        scale = (
            np.linalg.norm(vectors, axis=1, keepdims=True)
            if as_queries
            else self.radius
        )
        bits = (_augment_to_unit_norm(vectors / scale) - self.centre) @ self.planes > 0
        bit_weights = 1 << np.arange(SUBSTRING_BITS, dtype=np.int16)
        return bits.reshape(-1, SUBSTRINGS, SUBSTRING_BITS) @ bit_weights

    def code(self, vector: Column, as_queries: bool = False) -> Column:
        """Apply `encode` to a vector column."""

        def encode_batch(vectors: pa.Array) -> pa.Array:
            return matrix_to_arrow(
                self.encode(_to_matrix(vectors).astype(float), as_queries)
            )

        return map_chunks(vector, encode_batch, "array<short>")


class HammingTables:
    """Hash tables for Hamming distance search, one per code substring."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._first_buckets = np.arange(SUBSTRINGS) << SUBSTRING_BITS
        buckets = (codes + self._first_buckets).ravel()
        rows = (np.argsort(buckets) // SUBSTRINGS).astype(
            np.min_scalar_type(len(codes))
        )
        counts = np.bincount(buckets, minlength=SUBSTRINGS << SUBSTRING_BITS)
        # Store each bucket's first rows contiguously, padded with a sentinel index, so that most
        # probes take a single access. Only full buckets are looked up in the sorted rows.
        self._rows = rows
        self._counts = counts
        self._starts = np.cumsum(counts) - counts
        slots = np.arange(BUCKET_SLOTS)
        self._slots = rows.take(self._starts[:, None] + slots, mode="clip")
        self._slots[slots >= counts[:, None]] = len(codes)
        popcounts = np.bitwise_count(np.arange(1 << SUBSTRING_BITS))
        self._rings = [
            np.flatnonzero(popcounts == num_bits)
            for num_bits in range(SUBSTRING_BITS + 1)
        ]

    def nearest(self, code: np.ndarray, min_candidates: int) -> np.ndarray:
        """Return sorted row indices within the smallest Hamming radius with `min_candidates`."""
        radius = SUBSTRINGS * SUBSTRING_BITS
        size = len(self._codes)
        distances = np.full(size, radius + 1, np.int16)
        seen = np.zeros(size + 1, bool)
        distance_counts = np.zeros(radius + 1, int)
        for num_bits, flip_masks in enumerate(self._rings):
            # Probing one table at one more bit of distance extends the search radius by one.
            if (num_tables := radius + 1 - SUBSTRINGS * num_bits) <= 0:
                break
            previously_seen = seen.copy()
            self._mark(
                ((code + self._first_buckets)[:num_tables, None] ^ flip_masks).ravel(),
                seen,
            )
            new_rows = np.flatnonzero((seen ^ previously_seen)[:size])
            distances[new_rows] = new_distances = compute_hamming_distances(
                self._codes.take(new_rows, axis=0), code
            )
            distance_counts += np.bincount(
                new_distances, minlength=len(distance_counts)
            )
            radius = int(distance_counts.cumsum().searchsorted(min_candidates))
        return np.flatnonzero(distances <= radius)

    def _mark(self, buckets: np.ndarray, seen: np.ndarray) -> None:
        """Mark all rows in `buckets` as `seen`, in place."""
        slots = self._slots.take(buckets, axis=0)
        seen[slots.ravel().astype(np.intp)] = True
        full_buckets = buckets[slots[:, -1] < len(self._codes)]
        seen[
            self._rows[
                concat_ranges(self._starts[full_buckets], self._counts[full_buckets])
            ]
        ] = True


def compute_hamming_distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from `code` to each row of `codes`."""
    words = codes.view(np.uint64).T
    query_words = code.view(np.uint64)
    return sum(
        np.bitwise_count(word ^ query_word).astype(np.int16)
        for word, query_word in zip(words, query_words)
    )


@dataclass(frozen=True)
class VectorIndex:
    """Materialized `rows` of id, vector and code, with the encoder and its training sample."""

    rows: DataFrame
    size: int
    coder: Coder
    sample: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        sample_size: int = SHARD_ROWS,
        seed: int = 0,
    ) -> "VectorIndex":
        """Index all valid vectors, fitting the encoder on at most `sample_size` of them.

        Rows are excluded if their id is null, or if their vector is null, is zero, has a null or
        non-finite component, or is not of the most common length. Rows are deduplicated by id (see
        `deduplicate_by_id`). Other columns are ignored. An empty index returns no search results.
        """
        with workspace(vectors.sparkSession) as parent_workspace:
            valid_vectors = materialize(
                _filter_valid_vectors(vectors, id_col, vector_col)
            )
            length_counts = valid_vectors.groupBy(
                F.size("vector").alias("length")
            ).count()
            length, size = length_counts.orderBy(F.desc("count"), "length").first() or (
                1,
                0,
            )
            valid_vectors = valid_vectors.filter(F.size("vector") == length)
            sampled_vectors = sample_by_hash(
                valid_vectors, "id", size, sample_size
            ).toArrow()["vector"]
            sample = (
                _to_matrix(sampled_vectors).astype(float) if size else np.ones((1, 1))
            )
            coder = Coder.fit(sample, seed)
            rows = materialize(
                valid_vectors.withColumn("code", coder.code(F.col("vector"))),
                parent_workspace,
            )
        return cls(rows, size, coder, sample)

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.98,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return each query's approximate top `k` as `query_id`, `rank`, `vec_id` and `score`.

        The score is the double-precision inner product, with ties broken by lowest id. A row with
        the query's own id is excluded. Queries are filtered as in `build`. `recall` is roughly the
        fraction of true neighbours found, provided that queries resemble the indexed rows.
        """
        valid_queries = _filter_valid_vectors(queries, id_col, vector_col).filter(
            F.size("vector") == self.sample.shape[1]
        )
        valid_queries = materialize(
            valid_queries.withColumn("code", self.coder.code(F.col("vector"), True))
        )
        num_shards = ceil(self.size / SHARD_ROWS) or 1
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(
            ceil(valid_queries.count() / QUERIES_PER_BLOCK),
            ceil(parallelism / num_shards),
        )
        # A single shard may hold all of a query's neighbours, so search each for the full top `k`.
        depth = self._depth(k, recall)
        depth = max(
            ceil(depth * max(1, self.size / num_shards / len(self.sample))), 4 * (k + 1)
        )

        def search_group(rows: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_shard(rows, query_block, k, depth)

        def partition_and_replicate(
            df: DataFrame,
            partition_col: str,
            num_partitions: int,
            replica_col: str,
            num_replicas: int,
        ):
            partitioned = df.withColumn(
                partition_col,
                F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int"),
            )
            replicated = partitioned.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            )
            return replicated.groupBy("shard", "block")

        query_id_type, vec_id_type = (
            dict(df.dtypes)["id"] for df in (valid_queries, self.rows)
        )
        candidates = (
            partition_and_replicate(self.rows, "shard", num_shards, "block", num_blocks)
            .cogroup(
                partition_and_replicate(
                    valid_queries, "block", num_blocks, "shard", num_shards
                )
            )
            .applyInArrow(
                search_group,
                f"query_id {query_id_type}, vec_id {vec_id_type}, score double",
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _depth(self, k: int, recall: float) -> int:
        """Estimate the number of candidates needed to reach `recall` on the sample."""
        codes = self.coder.encode(self.sample)
        trial_queries = self.sample[:TRIAL_QUERIES]
        hamming_ranks = []
        for query_idx, code in enumerate(
            self.coder.encode(trial_queries, as_queries=True)
        ):
            distances = compute_hamming_distances(codes, code)
            scores = self.sample @ trial_queries[query_idx]
            scores[query_idx] = -np.inf
            top_k = np.argsort(scores)[-k:]
            hamming_ranks.append(np.searchsorted(np.sort(distances), distances[top_k]))
        return ceil(np.quantile(hamming_ranks, recall)) + 1


def _search_shard(rows: pa.Table, queries: pa.Table, k: int, depth: int) -> pa.Table:
    """Return one shard's top `k` rows per query by re-ranking at least `depth` nearest codes."""
    query_indices, row_indices, scores = [], [], []
    if len(rows) and len(queries):
        rows = rows.sort_by("id")
        ids = rows["id"].to_numpy()
        vectors = _to_matrix(rows["vector"])
        tables = HammingTables(_to_matrix(rows["code"]))
        query_rows = zip(
            queries["id"].to_numpy(),
            _to_matrix(queries["vector"]),
            _to_matrix(queries["code"]),
        )
        for query_idx, (query_id, vector, code) in enumerate(query_rows):
            candidates = tables.nearest(code, min(depth, len(rows)))
            candidates = candidates[ids[candidates] != query_id]
            # Unlike a matrix product, this gives identical rows exactly equal scores.
            exact_scores = (vectors[candidates] * vector.astype(float)).sum(axis=1)
            top_k = np.argsort(-exact_scores, kind="stable")[:k]
            query_indices += [query_idx] * len(top_k)
            row_indices += candidates[top_k].tolist()
            scores += exact_scores[top_k].tolist()
    columns = {
        "query_id": queries["id"].take(np.array(query_indices, int)),
        "vec_id": rows["id"].take(np.array(row_indices, int)),
        "score": np.array(scores, float),
    }
    return pa.table(columns)


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    rows = deduplicate_by_id(
        vectors.select(id_col, vector_col).toDF("id", "vector"), "id"
    )
    # Spark orders NaN above infinity, and a null component makes the predicate null.
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    return rows.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _augment_to_unit_norm(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [vectors, np.sqrt(np.maximum(1 - (vectors**2).sum(axis=1), 0))]
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array(pc.list_flatten(lists)).reshape(len(lists), -1)
