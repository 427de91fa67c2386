"""Tests for approximate nearest neighbour search against a brute-force baseline."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from merchfeed.llm import neighbours, queries
from merchfeed.llm.corpus import read_table
from merchfeed.llm.neighbours import (
    SUBSTRING_BITS,
    SUBSTRINGS,
    HammingTables,
    VectorIndex,
)
from merchfeed.session import create_small_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def check_and_compute_recall(result_df, vectors: np.ndarray, k: int) -> float:
    """Validate the scores and their ranking, then return the mean recall@k."""
    recalls = []
    for query_id, matches in (
        result_df.toPandas().sort_values("rank").groupby("query_id")
    ):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        assert (
            list(matches["rank"]) == list(range(1, k + 1))
            and matches.score.is_monotonic_decreasing
        )
        np.testing.assert_allclose(matches.score, scores[matches.vec_id], rtol=1e-9)
        recalls.append(matches.vec_id.isin(np.argsort(scores)[-k:]).mean())
    return np.mean(recalls)


@pytest.mark.parametrize("wanted", [1, 40, 700, 2000])
def test_probing_finds_all_codes_within_hamming_radius(wanted):
    rng = np.random.default_rng(0)
    flipped_bits = rng.random((2000, SUBSTRINGS, SUBSTRING_BITS)) < rng.random(
        (2000, 1, 1)
    )
    query_code = rng.integers(1 << SUBSTRING_BITS, size=SUBSTRINGS, dtype=np.int16)
    codes = (flipped_bits @ (1 << np.arange(SUBSTRING_BITS))).astype(
        np.int16
    ) ^ query_code
    distances = flipped_bits.sum(axis=(1, 2))

    expected_indices = np.flatnonzero(distances <= np.sort(distances)[wanted - 1])
    assert (
        HammingTables(codes).nearest(query_code, wanted).tolist()
        == expected_indices.tolist()
    )


def test_recall_on_realistic_embeddings(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    result_df = queries.nearest_neighbours(spark, medium_dir)

    assert to_multiset(result_df, "query_id") == {
        (query_id,): 20 for query_id in range(0, len(vectors), 20)
    }
    assert check_and_compute_recall(result_df, vectors, 20) >= 0.9


def test_recall_across_shards_with_varying_norms_and_nonzero_mean(spark):
    rng = np.random.default_rng(1)
    num_vectors = 20_000
    vectors = (rng.normal(size=(num_vectors, 16)) + 0.5) * rng.lognormal(
        0, 0.5, (num_vectors, 1)
    )
    embeddings_df = create_small_dataframe(
        spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist()))
    )

    result_df = VectorIndex.build(embeddings_df, sample_size=5000).search(
        embeddings_df.where("vec_id % 200 = 0"), k=10
    )
    assert check_and_compute_recall(result_df, vectors, 10) >= 0.9


@pytest.mark.parametrize("shards, least", [(1, 0.975), (40, 0.99)])
def test_recall_is_near_target_with_one_shard_and_above_target_with_many(
    spark, corpus_of, monkeypatch, shards, least
):
    shard_rows = 2048
    monkeypatch.setattr(neighbours, "SHARD_ROWS", shard_rows)
    vectors = np.random.default_rng(2).standard_normal(
        (shards * shard_rows, 64), np.float32
    )
    embeddings_df = read_table(
        spark, corpus_of(embeddings=list(enumerate(vectors))), "embeddings"
    )
    index = VectorIndex.build(embeddings_df, sample_size=shard_rows)

    result_df = index.search(embeddings_df.where("vec_id < 300"), k=20)
    assert check_and_compute_recall(result_df, vectors.astype(float), 20) >= least


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (1, [-1.0, 0.0]),
    ]
    rows = [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    )
    result_df = VectorIndex.build(embeddings_df).search(
        embeddings_df.where("vec_id NOT IN (1, 2, 3)"), k=20
    )

    assert to_multiset(result_df) == to_multiset(
        [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]
    )


def test_returns_lowest_ids_among_duplicate_vectors(spark, corpus_of):
    corpus_dir = corpus_of(embeddings=[(n, [0.1, 0.2, 0.3]) for n in range(1, 400)])
    result_df = queries.nearest_neighbours(spark, corpus_dir).where("query_id = 200")

    assert to_multiset(result_df, "rank", "vec_id") == to_multiset(
        (n, n) for n in range(1, 21)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_candidates_or_queries(spark, corpus_of, rows):
    assert queries.nearest_neighbours(spark, corpus_of(embeddings=rows)).collect() == []
