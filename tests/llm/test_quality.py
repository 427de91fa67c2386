"""Tests for the quality classifier: held-out accuracy, data leakage and edge cases."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from merchfeed.llm import queries
from merchfeed.llm.quality import QualityModel, TrainingConfig, fit_quality_model
from merchfeed.session import create_small_dataframe
from tests.llm.support import create_documents, generate_text, with_conflicting_columns
from tests.support import to_multiset

LABELS_SCHEMA = "doc_id long, quality int"


def shouted(seed: int) -> str:
    return generate_text(60, seed).replace(" ", "!! ")


def score_texts(spark, model: QualityModel, texts: list) -> list[float]:
    scores_df = create_documents(spark, texts).select(model.score(F.col("text")))
    return [score for (score,) in scores_df.collect()]


@pytest.fixture(scope="module")
def scored(spark, medium_dir):
    return queries.quality_scores(spark, medium_dir).collect()


@pytest.fixture(scope="module")
def labels(medium_dir):
    table = pq.read_table(f"{medium_dir}/labels.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["quality"].to_pylist()))


@pytest.mark.parametrize("label", [0, 1])
def test_per_class_recall_on_held_out_documents(scored, labels, label):
    held_out_rows = [
        row for row in scored if row.held_out and labels.get(row.doc_id) == label
    ]
    assert len(held_out_rows) > 10
    assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_scores_ignore_held_out_labels_other_columns_and_row_order(
    spark, scored, labels, medium_dir, corpus_of
):
    held_out_ids = {row.doc_id for row in scored if row.held_out}
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    corpus_dir = corpus_of(
        documents=[(doc["doc_id"], doc["text"]) for doc in reversed(docs)],
        labels=[
            (doc_id, label ^ (doc_id in held_out_ids))
            for doc_id, label in labels.items()
        ],
    )
    assert to_multiset(queries.quality_scores(spark, corpus_dir)) == to_multiset(scored)


def test_model_trained_on_sharded_edge_case_rows_scores_after_reload(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("merchfeed.llm.quality.SHARD_BYTES", 20_000)
    texts = [(n, generate_text(60, n) if n % 2 else shouted(n)) for n in range(200)]
    docs_df = create_documents(
        spark, [*texts, *texts[:9], (None, "no id"), (300, None), (301, "")]
    )
    label_rows = [(n, n % 2) for n in range(200)] * 2
    label_rows += [(None, 1), (0, None), (2, 7), (300, 0), (999, 1)]
    labels_df = with_conflicting_columns(
        create_small_dataframe(spark, LABELS_SCHEMA, label_rows)
    )
    model = fit_quality_model(
        with_conflicting_columns(docs_df), labels_df, TrainingConfig(max_examples=150)
    )
    model.save(spark, str(tmp_path / "model"))
    loaded_model = QualityModel.load(spark, str(tmp_path / "model"))

    text_with_junk_suffix = (
        generate_text(2000, 1) + " " + " ".join(map(shouted, range(2000)))
    )
    good_score, bad_score, long_score, empty_score, null_score = score_texts(
        spark,
        loaded_model,
        [generate_text(60, 500), shouted(501), text_with_junk_suffix, "", None],
    )
    assert good_score > 0.5 > max(bad_score, long_score)
    assert 0 <= empty_score == null_score <= 1


def test_score_defaults_to_one_half_without_training_data(spark, corpus_of):
    model = fit_quality_model(
        create_documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )

    assert score_texts(spark, model, ["anything", None]) == [0.5, 0.5]
    assert queries.quality_scores(spark, corpus_of()).collect() == []
