"""Single-pass profiling of cells. Fixed-size sketches are shuffled instead of raw values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchfeed.functions.cells import WORKBOOK_ID, filled
from merchfeed.functions.times import seconds_between
from merchfeed.operators.joins import join_lookup
from merchfeed.vocabulary import STAMP_FIELDS

SEASON_FIELD_KEY = ("seasons_id", "fields_id")

# 2^15 HyperLogLog registers give a standard error of 0.6 percent.
HLL_PRECISION = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A frequent-items sketch of this size overestimates a count by less than 0.0005 of the total, so
# values with a share of at least 0.002 always pass the threshold and those below 0.001 never do.
MAX_TRACKED_VALUES = 6000
MIN_FREQUENT_SHARE = 0.0016
# Pre-merge sketches in this many groups so that no single task has to merge all of them.
MERGE_GROUPS = 64


def profile_fields(cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Compute total, non-null and approximate distinct counts and max length by season and field."""
    cell_metrics = cells.select(
        WORKBOOK_ID,
        "fields_id",
        F.length("fieldvalue").alias("length"),
        F.when(F.isnotnull("fieldvalue"), F.xxhash64("fieldvalue")).alias(
            "fingerprint"
        ),
    )
    sketch = F.hll_sketch_agg("fingerprint", HLL_PRECISION)
    return _group_by_season_field(cell_metrics, workbooks).agg(
        F.count("*").alias("cell_count"),
        F.count("length").alias("filled"),
        F.max("length").alias("max_length"),
        F.hll_sketch_estimate(sketch).alias("distinct_values"),
    )


def compute_lead_time_quantiles(cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Estimate quantiles of seconds from creating to filling a stamp cell, by season and channel."""
    created_at = F.col("create_date")
    stamped_at = F.col("modified_date")
    lead_times = cells.filter(
        filled(*STAMP_FIELDS) & (stamped_at >= created_at)
    ).select(
        WORKBOOK_ID,
        "fields_id",
        seconds_between(created_at, stamped_at).alias("seconds"),
    )
    quantiles = F.percentile_approx(
        "seconds", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return _group_by_season_field(lead_times, workbooks).agg(
        F.count("*").alias("cell_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_frequent_values(cells: DataFrame) -> DataFrame:
    """Return values that occur in roughly 0.2% or more of their field's non-null cells."""
    sketches = (
        cells.filter(F.isnotnull("fieldvalue"))
        .withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("fields_id", "group")
        .agg(
            F.count("*").alias("filled"),
            F.expr(f"approx_top_k_accumulate(fieldvalue, {MAX_TRACKED_VALUES})").alias(
                "sketch"
            ),
        )
        .groupBy("fields_id")
        .agg(
            F.sum("filled").alias("filled"),
            F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_VALUES})").alias(
                "sketch"
            ),
        )
    )
    estimates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {MAX_TRACKED_VALUES})"))
    value_counts = sketches.select(
        "fields_id", estimates.alias("fieldvalue", "estimate"), "filled"
    )
    return value_counts.filter(
        F.col("estimate") >= MIN_FREQUENT_SHARE * F.col("filled")
    )


def _group_by_season_field(cells: DataFrame, workbooks: DataFrame):
    seasons = workbooks.select(F.col("id").alias(WORKBOOK_ID), "seasons_id").dropna()
    return join_lookup(cells, seasons, WORKBOOK_ID).groupBy(*SEASON_FIELD_KEY)
