"""Synthetic test data and reference implementations for the corpus operators."""

import re
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchfeed.llm.queries import get_reference_sql
from merchfeed.session import create_small_dataframe
from tests.support import to_multiset, sql

PYTHON_PLAN_NODES = ("Python", "Pandas", "Arrow")
# Column names the operators use internally, plus two that require escaping.
CONFLICTING_COLUMNS = (
    "id row size rank digest count node hub label kind value names edits block shard epoch place"
    " number weight part participant payload score vector code _salt a.b `"
).split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate synthetic lowercase words, deterministically for a given seed."""
    rng = Random(seed)
    syllables = "ka lo mi ne su tra vo zé".split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 5)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def create_documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame from a list of texts or (id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    schema = "doc_id long, text string"
    return (
        create_small_dataframe(spark, schema, rows)
        if rows
        else spark.createDataFrame([], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS`, with its own name as the value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def shingles(text: str | None, size: int) -> set:
    """Return the set of word shingles in a text."""
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_components(
    texts: list[str | None], shingle_size: int
) -> dict[int, int]:
    """Map each text's index to the lowest index in its connected component.

    Compares all pairs and links those with a Jaccard similarity of at least 0.8.
    """
    shingle_sets, labels = [shingles(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and shingle_sets[a]:
            if 5 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * len(
                shingle_sets[a] | shingle_sets[b]
            ):
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    return dict(enumerate(labels))


def assert_matches_reference_sql(
    result_df: DataFrame, query_name: str, input_dir: str
) -> None:
    """Assert that the columns and rows match those of the reference SQL for `query_name`."""
    expected = sql(input_dir, get_reference_sql(query_name))
    assert result_df.columns == [column[0] for column in expected.description]
    assert to_multiset(result_df) == to_multiset(expected.fetchall())
