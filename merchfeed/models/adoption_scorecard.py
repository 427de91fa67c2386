"""Predict a planned row's adoption probability from its price, cost, units, newness and priority.

The model is a scorecard: a row's values are bucketized into categorical features such as `units=22`
or `priority=high`, logistic regression learns a weight per feature, and a row's weights sum to its
log odds. Rows with identical features are aggregated into weighted examples before fitting, so the
cost of an optimizer pass does not grow with the row count.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchfeed import vocabulary as v
from merchfeed.functions.cells import ROW_KEY, WORKBOOK_ID, filled, is_in_fields
from merchfeed.functions.text import typed_number, normalize_word
from merchfeed.operators.joins import join_lookup
from merchfeed.session import create_small_dataframe
from merchfeed.sources.workspace import materialize

AMOUNT_FIELDS = {"price": v.PRICE_FIELD, "cost": v.COST_FIELD, "units": v.UNITS_FIELD}
WORD_FIELDS = {"newness": v.NEWNESS_FIELD, "priority": v.PRIORITY_FIELD}

BASELINE = "baseline"
# Size of the hashed feature space, which bounds the optimizer's memory usage.
FEATURE_SLOTS = 1 << 18
REGULARIZATION = 0.0005
# Floating-point sums across tasks vary between runs; round so stored weights are reproducible.
WEIGHT_TYPE = "decimal(9, 4)"


def extract_row_features(cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Return each workbook row with its `mode`, features (`traits`) and label (`stamped`).

    Uses the latest parseable value of each field. A missing value is encoded as its own feature.
    """
    parsed_cells = cells.withColumns(
        {
            "amount": F.when(
                is_in_fields(*AMOUNT_FIELDS.values()), typed_number("fieldvalue")
            ),
            "word": F.when(
                is_in_fields(*WORD_FIELDS.values()), normalize_word("fieldvalue")
            ),
        }
    )

    def get_latest_value(field: int, value_col: str) -> Column:
        version = F.struct("modified_date", value_col)
        return F.max(F.when(is_in_fields(field) & F.isnotnull(value_col), version))[
            value_col
        ]

    rows = parsed_cells.groupBy(*ROW_KEY).agg(
        F.bool_or(filled(*v.STAMP_FIELDS)).alias("stamped"),
        *(
            get_latest_value(field, "amount").alias(name)
            for name, field in AMOUNT_FIELDS.items()
        ),
        *(
            get_latest_value(field, "word").alias(name)
            for name, field in WORD_FIELDS.items()
        ),
    )
    levels = {
        "price": _log_bucketize(F.col("price"), per_doubling=1),
        "units": _log_bucketize(F.col("units"), per_doubling=2),
        "cost_share": _log_bucketize(F.try_divide("cost", "price"), per_doubling=8),
        **{name: F.col(name) for name in WORD_FIELDS},
    }
    features = F.array(
        *(F.concat_ws("", F.lit(f"{name}="), level) for name, level in levels.items())
    )
    with_mode = join_lookup(
        rows, workbooks.select(WORKBOOK_ID, "mode"), WORKBOOK_ID, like=cells
    )
    return with_mode.select(*ROW_KEY, "mode", "stamped", features.alias("traits"))


def fit_scorecard(df: DataFrame) -> DataFrame:
    """Fit a model of `stamped` on `traits`. Return a `weight` for each `trait` and the baseline."""
    spark = df.sparkSession
    counts = df.groupBy(
        "traits", F.col("stamped").cast("double").alias("label")
    ).count()
    # One featureless example per class keeps the odds finite if all rows have the same label.
    pseudocounts = create_small_dataframe(
        spark, "label double, count bigint", [(0, 1), (1, 1)]
    )
    examples = materialize(
        counts.unionByName(pseudocounts.withColumn("traits", F.array()))
    )
    model = LogisticRegression(
        weightCol="count", regParam=REGULARIZATION, standardization=False
    ).fit(_with_hashed_features(examples))

    features = examples.select(F.explode("traits").alias("trait")).distinct()
    predictions = model.transform(
        _with_hashed_features(features.withColumn("traits", F.array("trait")))
    )
    weights = predictions.select(
        "trait", vector_to_array("rawPrediction")[1] - model.intercept
    )
    baseline = create_small_dataframe(
        spark, "trait string, weight double", [(BASELINE, model.intercept)]
    )
    return baseline.union(weights).withColumn(
        "weight", F.col("weight").cast(WEIGHT_TYPE)
    )


def score(df: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Predict adoption `likelihood` for `extract_row_features` output, ignoring unseen features."""
    features = df.withColumn("trait", F.explode(F.array_append("traits", BASELINE)))
    probability = 1 / (1 + F.exp(-F.sum("weight")))
    with_weights = join_lookup(
        features.select(*ROW_KEY, "stamped", "trait"), scorecard, "trait"
    )
    return with_weights.groupBy(*ROW_KEY, "stamped").agg(
        probability.alias("likelihood")
    )


def _with_hashed_features(df: DataFrame) -> DataFrame:
    """Hash each feature into two slots, so features that collide in one remain distinguishable."""
    terms = F.concat(
        "traits", F.transform("traits", lambda feature: F.concat(F.lit("#"), feature))
    )
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=FEATURE_SLOTS
    )
    return hasher.transform(df.withColumn("terms", terms))


def _log_bucketize(amount: Column, per_doubling: int) -> Column:
    """Return the log-scale bucket of `amount`, or null if it is not positive."""
    return F.floor(F.log2(amount) * per_doubling).cast("string")
