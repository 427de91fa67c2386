"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from merchfeed.llm import linking, queries
from merchfeed.llm.linking import SimilarityConfig, cluster_similar_texts
from merchfeed.llm.near_dedup import (
    densified_signatures,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from merchfeed.llm.shingles import build_shingle_sets
from tests.llm import support
from tests.llm.support import (
    brute_force_components,
    create_documents,
    generate_text,
    shingles,
)
from tests.support import to_multiset, forbidding, count_shuffled_rows


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def cluster_single_bucket(spark, texts: list[str]) -> dict[int, int]:
    def build_constant_signatures(shingle_sets):
        return np.zeros((len(shingle_sets.counts), 1), np.uint64)

    docs_df = create_documents(spark, texts).toDF("id", "text")
    clusters_df = cluster_similar_texts(
        docs_df, build_constant_signatures, SimilarityConfig()
    )
    return dict(clusters_df.select("id", "component_id").collect())


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAbÉé \t\n\x0b\x00\xa0", max_size=40)),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_intersection_sizes(texts, size):
    hashed_sets = [
        set(row)
        for row in build_shingle_sets(pa.array(texts, pa.string()), size).lists()
    ]
    reference_sets = [shingles(text, size) for text in texts]

    overlaps = [len(a & b) for a in hashed_sets for b in hashed_sets]
    assert overlaps == [len(a & b) for a in reference_sets for b in reference_sets]


@pytest.mark.parametrize("shared", [2, 20, 2000])
def test_signatures_estimate_jaccard_even_with_sparse_bins(shared):
    def build_text(pair: int, start: int) -> str:
        return " ".join(f"{pair}-{i}" for i in range(start, start + shared * 3 // 2))

    texts = [
        build_text(pair, start) for pair in range(100) for start in (0, shared // 2)
    ]
    signatures = densified_signatures(build_shingle_sets(pa.array(texts), 1))

    assert signatures.all()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.5, abs=0.02)


def test_realistic_documents_match_reference_sql(spark, medium_dir):
    with forbidding("CartesianProduct", "BroadcastNestedLoopJoin"):
        result_df = queries.near_duplicates(spark, medium_dir)
    support.assert_matches_reference_sql(result_df, "near_duplicates", medium_dir)


@pytest.mark.usefixtures("nothing_is_small")
def test_sparse_cluster_chain_and_edge_cases_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_WEIGHT", 30_000)
    base_text = generate_text(120, 1)
    chain_words = generate_text(700, 2).split()
    long_text = generate_text(200_000, 3)
    texts = [apply_random_edits(base_text, 1 + seed % 6, seed) for seed in range(250)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 9)]
    Random(0).shuffle(texts)
    texts += [None, None, "", " \n", "One two", "one\tTWO ", "É", "é"]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "j k l m n o p",
        "j k l m n o p q",
    ]
    expected = brute_force_components(texts, 5) | dict.fromkeys(
        (len(texts), len(texts) + 1), len(texts)
    )
    texts += [long_text, apply_random_edits(long_text, 500, 4)]

    assert to_multiset(
        find_near_duplicate_groups(create_documents(spark, texts))
    ) == to_multiset(
        (i, len(shingles(text, 5)), expected[i], i == expected[i])
        for i, text in enumerate(texts)
    )


def test_links_similar_bucket_members_when_hub_is_dissimilar(spark):
    texts = [generate_text(60, seed) for seed in range(20)]
    texts += [f"{text} more" for text in texts[1:]]

    assert cluster_single_bucket(spark, texts) == brute_force_components(texts, 5)


def test_shuffle_stays_linear_with_shared_boilerplate(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_WEIGHT", 5000)
    boilerplate, num_docs = generate_text(20, 7), 2000
    texts = [f"{boilerplate} {i} is the number of this text" for i in range(num_docs)]

    def run_clustering() -> None:
        clusters = cluster_single_bucket(spark, [*texts, f"{texts[9]} too"])
        assert clusters == {i: i for i in range(num_docs)} | {num_docs: 9}

    assert count_shuffled_rows(spark, run_clustering) < 50 * num_docs


def test_document_unmatched_in_large_bucket_still_matches_in_small_bucket(spark):
    unrelated_text = generate_text(30, 8)
    body = generate_text(404, 9)
    boilerplate = generate_text(90, 10)
    small_bucket = [unrelated_text, body, f"{body} {boilerplate}"]
    large_bucket = [
        f"{boilerplate} {generate_text(40, seed)}" for seed in range(100, 700)
    ]
    shingle_counts = [len(shingles(text, 5)) for text in small_bucket]

    def build_two_band_signatures(shingle_sets):
        in_large = ~np.isin(shingle_sets.counts, shingle_counts[:2])
        in_small = np.isin(shingle_sets.counts, shingle_counts)
        doc_hashes = np.add.reduceat(shingle_sets.values, shingle_sets.starts)
        return np.column_stack([doc_hashes * ~in_large, doc_hashes * ~in_small])

    docs_df = create_documents(spark, large_bucket + small_bucket).toDF("id", "text")
    clusters_df = cluster_similar_texts(
        docs_df, build_two_band_signatures, SimilarityConfig()
    )

    assert to_multiset(
        clusters_df.filter("id != component_id"), "id", "component_id"
    ) == {(602, 601): 1}


def test_shuffle_stays_linear_for_large_duplicate_cluster(spark):
    base_text = generate_text(100, 5)
    num_copies = 4000
    docs_df = create_documents(
        spark,
        [f"{base_text} {i}" for i in range(num_copies)] + [base_text] * num_copies,
    )

    def run_clustering() -> None:
        assert to_multiset(find_near_duplicate_groups(docs_df), "component_id") == {
            (0,): 2 * num_copies
        }

    assert count_shuffled_rows(spark, run_clustering) < 100 * num_copies


def test_removes_duplicates_and_preserves_columns(spark):
    text = generate_text(50, 6)
    rows = [
        (3, text),
        (3, text),
        (4, f"{text} x"),
        (5, "a"),
        (5, "b"),
        (None, text),
        (6, None),
    ]
    deduplicated_df = drop_near_duplicates(
        support.with_conflicting_columns(create_documents(spark, rows))
    )

    expected = [(3, text), (5, "b"), (None, text), (6, None)]
    assert to_multiset(deduplicated_df) == to_multiset(
        (*row, *support.CONFLICTING_COLUMNS) for row in expected
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents(spark, [])).isEmpty()
