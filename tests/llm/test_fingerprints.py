"""Tests for Jaccard similarity estimation and matching with MinHash fingerprints."""

import pytest
from pyspark.sql import functions as F

from merchfeed.llm.fingerprints import MinHasher, match_fingerprints
from merchfeed.session import create_small_dataframe
from tests.llm.support import (
    brute_force_components,
    create_documents,
    generate_text,
    shingles,
    with_conflicting_columns,
)
from tests.support import to_multiset


def compute_similarities(spark, pairs: list[tuple]) -> list[float]:
    hasher = MinHasher()
    pairs_df = create_small_dataframe(spark, "a string, b string", pairs)
    fingerprints_df = pairs_df.select(
        *(hasher.fingerprint(F.col(name)).alias(name) for name in "ab")
    )
    return [
        value
        for (value,) in fingerprints_df.select(
            hasher.likeness(F.col("a"), F.col("b"))
        ).collect()
    ]


def test_similarity_approximates_jaccard_index(spark):
    words = generate_text(2000, 1).split()
    pairs = [
        (" ".join(words[:1000]), " ".join(words[i : i + 1000]))
        for i in range(0, 1001, 50)
    ]
    shingle_pairs = [(shingles(a, 5), shingles(b, 5)) for a, b in pairs]

    expected = [len(a & b) / len(a | b) for a, b in shingle_pairs]
    assert compute_similarities(spark, pairs) == pytest.approx(expected, abs=0.15)


def test_fingerprints_handle_edge_cases_and_do_not_truncate_long_texts(spark):
    prefix = generate_text(100_000, 2)
    pairs = [
        (None, ""),
        (" \n", ""),
        ("", "word"),
        ("A  word", "a word"),
        ("a word", "word a"),
    ]
    *edge_case_scores, long_text_score = compute_similarities(
        spark, [*pairs, (prefix, f"{prefix} {generate_text(100_000, 3)}")]
    )

    assert edge_case_scores == [1, 1, 0, 1, 0]
    assert long_text_score == pytest.approx(0.5, abs=0.15)


def test_matches_agree_with_brute_force(spark):
    words = generate_text(3000, 4).split()
    texts = [
        " ".join(words[i : i + 100]) for i in range(2900) if i % 200 in (0, 5, 12, 30)
    ]
    texts += [None, "", texts[0]]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    matched_df = match_fingerprints(
        with_conflicting_columns(create_documents(spark, rows))
    )

    assert to_multiset(matched_df, "doc_id", "class_id") == to_multiset(
        brute_force_components(texts, 5).items()
    )


def test_empty_input_returns_no_matches(spark):
    assert match_fingerprints(create_documents(spark, [])).isEmpty()
