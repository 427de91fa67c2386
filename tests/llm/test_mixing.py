"""Tests for source mixing: targets, quotas and shard assignment."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from merchfeed.llm import queries
from merchfeed.llm.mixing import (
    MixConfig,
    allocate_capped_targets,
    assign_blocks_to_shards,
    mix_sources,
    count_words,
)
from merchfeed.session import create_small_dataframe
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset


def test_redistributes_excess_from_capped_sources():
    sizes = {"a": 10, "b": 60, "c": 330, None: 0}
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    total = Fraction(400)

    assert allocate_capped_targets(sizes, weights, total, 3) == {
        "a": 30,
        "b": 180,
        "c": 190,
        None: 0,
    }
    assert allocate_capped_targets(sizes, {"a": 1}, total, 3) == {
        "a": 30,
        "b": 0,
        "c": 0,
        None: 0,
    }


def test_assigns_each_block_once_with_hypergeometric_distribution(spark):
    quotas = {0: 12_000, 1: 0, 2: 1, 3: 24_000}
    num_shards = 601
    assignments = assign_blocks_to_shards(spark, quotas, num_shards, seed=1).collect()

    assert to_multiset(row[:2] for row in assignments) == to_multiset(
        (i, b) for i in quotas for b in range(quotas[i])
    )
    assert set(Counter(row.shard for row in assignments).values()) == {59, 60}
    first_source_counts = np.bincount(
        [row.shard for row in assignments if row.number == 0], minlength=num_shards
    )
    assert first_source_counts.var() == pytest.approx(60 * 1 / 3 * 2 / 3, rel=0.2)


def test_mix_meets_targets_with_balanced_shuffled_shards_regardless_of_partitioning(
    spark,
):
    source_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 = 1 THEN 'rare' END AS source"
    )
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", source_expr, "1 + pmod(hash(id), 40) AS words"
    )
    weights = {"hot": 5, "rare": 2, None: 1}
    config = MixConfig(block_size=200, shard_size=20_000)
    mix = mix_sources(docs_df, weights, F.col("words"), config)
    mixed_pdf = mix.rows.toPandas().fillna({"source": ""})

    targets = {row.source or "": row.target for row in mix.sources.collect()}
    assert dict(mixed_pdf.groupby("source").words.sum()) == pytest.approx(
        targets, abs=20
    )
    copy_counts = mixed_pdf.groupby(["source", "doc_id"]).size()
    assert {name: set(copy_counts[name]) for name in targets} == {
        "hot": {2, 3},
        "rare": {3},
        "": {1},
    }
    for _, shard in mixed_pdf.groupby("shard"):
        assert shard.words.sum() == pytest.approx(20_000, rel=0.2)
        assert sorted(shard.position) == list(range(len(shard)))
        assert abs(shard.position.corr(shard.doc_id)) < 0.15
    repartitioned_mix = mix_sources(
        docs_df.repartition(5), weights, F.col("words"), config
    )
    assert to_multiset(repartitioned_mix.rows) == to_multiset(mix.rows)


def test_mix_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [(1, "a b", None), (1, "a b", None), (None, "c", None), (2, None, None)]
    rows += [(3, "", "blank"), (4, generate_text(100_000, 1), "unweighted")]
    schema = "doc_id long, text string, source string"
    docs_df = with_conflicting_columns(create_small_dataframe(spark, schema, rows))
    mixed_df = mix_sources(
        docs_df, {None: 1, "blank": 1}, count_words(F.col("text"))
    ).rows

    assert mixed_df.columns == [*docs_df.columns, "position"]
    passthrough_columns = [
        name for name in CONFLICTING_COLUMNS if name not in ("shard", "epoch")
    ]
    expected = to_multiset((*row, *passthrough_columns) for row in rows[:4] * 3)
    assert to_multiset(mixed_df.drop("shard", "epoch", "position")) == expected


def test_realistic_sources_are_within_half_a_document_of_target(spark, medium_dir):
    docs_pdf = queries.source_mix(spark, medium_dir).toPandas()
    sources_pdf = docs_pdf.groupby("source").agg(
        {"size": "max", "source_size": "first", "target": "first", "taken": "sum"}
    )
    is_uncapped = sources_pdf.target < 3 * sources_pdf.source_size

    assert docs_pdf.doc_id.is_unique and (docs_pdf.taken <= 3 * docs_pdf["size"]).all()
    assert sources_pdf.target.sum() == pytest.approx(docs_pdf["size"].sum())
    assert (sources_pdf.target / np.resize([5, 2, 1], len(sources_pdf)))[
        is_uncapped
    ].std() < 1e-6
    assert (
        (sources_pdf.taken - sources_pdf.target).abs() <= sources_pdf["size"] / 2
    ).all()


def test_reports_duplicate_rows_separately(spark, corpus_of):
    rare_docs = [(1, "a b", None, "rare")] * 2 + [(None, "c", None, "rare")] * 3
    common_docs = [(i, "d e f g h i j", None, None) for i in range(10, 20)]
    result_df = queries.source_mix(spark, corpus_of(documents=rare_docs + common_docs))

    actual = to_multiset(
        result_df.where("source = 'rare'"), "doc_id", "size", "source_size", "taken"
    )
    assert actual == {(1, 2, 7, 6): 2, (None, 1, 7, 3): 3}
    assert result_df.agg(F.count("*"), F.sum("size"), F.sum("taken")).first() == (
        15,
        77,
        77,
    )


@pytest.mark.parametrize(
    "docs", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_samples_nothing_from_empty_or_blank_input(spark, corpus_of, docs):
    result_df = queries.source_mix(spark, corpus_of(documents=docs))
    assert to_multiset(result_df, "doc_id", "size", "target", "taken") == to_multiset(
        (doc_id, 0, 0, 0) for doc_id, _ in docs
    )
