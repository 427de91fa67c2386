"""Tests for the models' holdout accuracy, target leakage and determinism."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from merchfeed.models.price_points import get_priced_articles, suggest_price_points
from merchfeed.queries.models import adoption_likelihood, price_point_imputation
from merchfeed.session import create_small_dataframe
from merchfeed.sources.tables import Tables
from tests.support import to_multiset, sql
from tests.workbooks import make_adopted_row, make_cell, make_planning_tables


@pytest.fixture(scope="module")
def scores(spark, medium_dir):
    return adoption_likelihood(spark, medium_dir)


def test_adoption_auc_meets_threshold_on_holdout_seasons(scores):
    rows = scores.collect()
    positive_scores = [row.likelihood for row in rows if row.stamped]
    negative_scores = [row.likelihood for row in rows if not row.stamped]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )

    assert len(rows) >= 500 and all(0 <= row.likelihood <= 1 for row in rows)
    assert u_statistic / (len(positive_scores) * len(negative_scores)) >= 0.65


def test_scores_are_independent_of_holdout_labels_and_row_order(
    spark, scores, medium_dir, input_of
):
    def fetch_rows(query: str) -> list[dict]:
        return [
            row for (row,) in sql(medium_dir, f"SELECT t FROM ({query}) t").fetchall()
        ]

    masked_cells = fetch_rows(
        """SELECT c.* REPLACE (if(initial_data_loaded = 'N' AND fields_id IN (184, 185, 186),
                                  NULL, fieldvalue) AS fieldvalue)
           FROM mat_cells c JOIN workbooks w ON w.id = magtemplates_id
           JOIN seasons s ON s.id = seasons_id ORDER BY hash(c)"""
    )
    input_dir = input_of(
        mat_cells=masked_cells,
        workbooks=fetch_rows("FROM workbooks"),
        seasons=fetch_rows("FROM seasons"),
    )

    expected = scores.withColumn("stamped", F.lit(False))
    assert to_multiset(adoption_likelihood(spark, input_dir)) == to_multiset(expected)


@pytest.mark.parametrize(
    "history", [[], make_adopted_row(1, 0, "A")], ids=["none", "one outcome"]
)
def test_malformed_rows_are_scored_with_minimal_training_data(spark, input_of, history):
    cell_args = [(0, 21, "tbd"), (0, 21, "0"), (0, 22, "-3"), (1, 77, None)]
    cells_to_score = [make_cell(2, *args) for args in cell_args]
    input_dir = input_of(**make_planning_tables(history + cells_to_score, initial=(2,)))
    rows = adoption_likelihood(spark, input_dir).collect()

    assert len(rows) == 2 and all(0 <= row.likelihood <= 1 for row in rows)


def test_model_learns_every_value_of_high_cardinality_feature(spark, input_of):
    def make_labelled_cells(workbook_id: int, row_count: int) -> list[dict]:
        feature_cells = [
            make_cell(workbook_id, row_id, 90, f"word {row_id % 1000}")
            for row_id in range(row_count)
        ]
        return feature_cells + [
            make_cell(workbook_id, row_id, 184, "stamp")
            for row_id in range(0, row_count, 2)
        ]

    input_dir = input_of(
        **make_planning_tables(
            make_labelled_cells(1, 20_000) + make_labelled_cells(2, 1000), initial=(2,)
        )
    )
    scored_rows = adoption_likelihood(spark, input_dir).collect()

    assert len(scored_rows) == 1000
    assert all(
        row.likelihood > 0.55 if row.stamped else row.likelihood < 0.45
        for row in scored_rows
    )


def test_price_point_accuracy_meets_threshold(spark, medium_dir):
    rows = price_point_imputation(spark, medium_dir).collect()
    labelled_rows = [row for row in rows if row.known]

    assert len(labelled_rows) >= 1000
    assert {row.predicted for row in rows} <= {row.known for row in labelled_rows}
    assert sum(row.predicted == row.known for row in labelled_rows) >= 0.5 * len(
        labelled_rows
    )


def test_price_point_predictions_ignore_labels_from_same_style(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    priced_articles = get_priced_articles(
        tables.articles, tables.characteristics, tables.master, tables.codes
    )
    (largest_style,), _ = to_multiset(
        priced_articles.dropna(subset="zz_style"), "zz_style"
    ).most_common(1)[0]
    is_largest_style = F.col("zz_style") == largest_style
    relabelled = priced_articles.withColumn(
        "known", F.when(is_largest_style, "Leak").otherwise(F.col("known"))
    )

    def predict_for_style(articles):
        predictions = suggest_price_points(articles).join(
            priced_articles.filter(is_largest_style), "matnr", "semi"
        )
        return to_multiset(predictions, "matnr", "predicted")

    assert predict_for_style(relabelled) == predict_for_style(priced_articles)


def test_predicted_price_point_is_null_only_if_no_other_style_is_labelled(spark):
    rows = [
        ("a", "s", Decimal(5), "Good"),
        ("b", "s", Decimal(5), None),
        ("s", None, Decimal(0), None),
    ]
    schema = "matnr string, zz_style string, ticket_price decimal(13, 3), known string"
    null_features = dict.fromkeys(
        ("prdha", "matkl", "zz_subclass1", "zz_subrand1"), F.expr("string(null)")
    )
    predictions = suggest_price_points(
        create_small_dataframe(spark, schema, rows).withColumns(null_features)
    )

    assert to_multiset(predictions, "matnr", "predicted") == to_multiset(
        [("a", None), ("b", None), ("s", "Good")]
    )
