"""Data skew tests: hot keys and heavy duplication give correct results and balanced partitions."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from merchfeed.operators.counted import (
    explode_copies_distributed,
    with_unit_copies,
    explode_copies,
)
from merchfeed.operators.joins import find_skewed_buckets, join_lookup, join_many
from merchfeed.operators.records import to_records, with_run_time
from merchfeed.operators.staging import backfill_choices
from merchfeed.queries import audits, qualification
from merchfeed.session import changed_settings, create_small_dataframe
from merchfeed.sources.tables import Tables
from tests.support import to_multiset, get_physical_plan
from tests.workbooks import (
    OLD_TIME,
    RUN_TIME,
    make_adopted_row,
    make_cell,
    make_planning_tables,
)

ROWS = 6000
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one key and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 3 = 0 THEN null ELSE id END AS key"
    )
    return spark.range(ROWS, numPartitions=16).selectExpr(key_expr)


@pytest.fixture
def lookup(spark):
    return spark.range(ROWS).selectExpr("id div 2 AS key", "id AS value")


def get_max_partition_fraction(df) -> float:
    partition_sizes = to_multiset(df.select(F.spark_partition_id())).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(skewed, lookup, how):
    assert to_multiset(join_lookup(skewed, lookup, "key", how)) == to_multiset(
        skewed.join(lookup, "key", how)
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_join_lookup_distributes_hot_key_across_partitions(spark, skewed, lookup):
    with changed_settings(
        spark, {**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": "32"}
    ):
        assert get_max_partition_fraction(skewed.join(lookup, "key", "left")) > 0.5
        assert (
            get_max_partition_fraction(join_lookup(skewed, lookup, "key", "left")) < 0.2
        )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_many_distributes_hot_lookup_key_across_partitions(
    spark, skewed, lookup, how
):
    with changed_settings(
        spark, {**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": "32"}
    ):
        plain_df = lookup.join(skewed, "key", how)
        balanced_df = join_many(lookup, skewed, "key", how, lookup_like=skewed)

        assert to_multiset(balanced_df) == to_multiset(plain_df)
        assert (
            get_max_partition_fraction(balanced_df)
            < 0.3
            < get_max_partition_fraction(plain_df)
        )


@pytest.mark.usefixtures("nothing_is_small")
def test_join_lookup_distributes_hot_key_from_single_input_partition(spark, lookup):
    key_expr = f"greatest(id, {ROWS // 2}) AS key"
    clustered_df = spark.range(ROWS, numPartitions=2).selectExpr(key_expr, "id")
    with changed_settings(
        spark, {**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": "32"}
    ):
        assert (
            get_max_partition_fraction(join_lookup(clustered_df, lookup, "key", "left"))
            < 0.25
        )


@pytest.mark.usefixtures("nothing_is_small")
def test_backfill_distributes_row_with_many_choices_across_partitions(spark, input_of):
    choice_cells = [make_cell(1, 0, 3, f"choice {n}") for n in range(ROWS)]
    tables = Tables(
        spark,
        input_of(**make_planning_tables(make_adopted_row(1, 0, None) + choice_cells)),
    )
    notes_df = tables.cells.filter("fields_id = 77").join(tables.field_map, "fields_id")
    with changed_settings(
        spark, {**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": "32"}
    ):
        backfill_df = backfill_choices(
            to_records(with_run_time(notes_df, RUN_TIME)), tables.cells
        )

        assert backfill_df.count() == ROWS
        assert get_max_partition_fraction(backfill_df) < 0.25


def test_lookup_joined_from_small_tables_gets_no_broadcast_hint(skewed, lookup):
    def has_hint(df) -> bool:
        return "Hint" in df._jdf.queryExecution().analyzed().toString()

    assert has_hint(join_lookup(skewed, lookup, "key"))
    assert not has_hint(join_lookup(skewed, lookup.join(skewed, "key"), "key"))


def test_only_hot_keys_are_salted(skewed, lookup):
    assert len(find_skewed_buckets(skewed, ["key"])) == 2
    assert find_skewed_buckets(lookup, ["key"]) == {}


def test_lookup_is_broadcast_only_below_threshold(spark, skewed, lookup):
    assert "Broadcast" in get_physical_plan(join_lookup(skewed, lookup, "key"))
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in get_physical_plan(join_lookup(skewed, lookup, "key"))


def test_explode_copies_emits_one_row_per_copy(spark):
    counts = [1, 2, 3, 4, 5, 64, 65, 1000, 4095, 4096, 4097, 100_003]
    counted_df = create_small_dataframe(
        spark, "id bigint, copies bigint", [(n, n) for n in counts]
    )

    for exploded_df in (
        explode_copies(counted_df),
        explode_copies_distributed(counted_df, together="id"),
    ):
        assert to_multiset(exploded_df.groupBy("id").count()) == to_multiset(
            (n, n) for n in counts
        )


def test_distributed_explode_spreads_copies_of_one_row_across_partitions(spark):
    counted_df = create_small_dataframe(spark, "id bigint, copies bigint", [(1, 8000)])
    assert (
        get_max_partition_fraction(
            explode_copies_distributed(counted_df, together="id")
        )
        == 1 / 8
    )


def test_distributed_explode_avoids_partition_skew_on_hot_key(skewed):
    assert (
        get_max_partition_fraction(
            explode_copies_distributed(with_unit_copies(skewed), together="key")
        )
        < 0.2
    )


def test_duplicate_cells_are_counted_without_join_explosion(spark, input_of):
    input_dir = input_of(**make_planning_tables(make_adopted_row(1, 0, "A") * 20_000))
    assert to_multiset(qualification.qualified_rows(spark, input_dir)) == to_multiset(
        [(1, 0, "delta", 20_000**3)]
    )


def test_row_with_many_styles_and_colors_is_matched_without_join_explosion(
    spark, input_of
):
    unmatched_cells = [
        make_cell(1, 0, field_id, f"other {n}", OLD_TIME + timedelta(seconds=n))
        for field_id in (1, 2)
        for n in range(100_000)
    ]
    input_dir = input_of(
        **make_planning_tables(make_adopted_row(1, 0, "A") + unmatched_cells)
    )

    assert to_multiset(qualification.qualified_rows(spark, input_dir)) == to_multiset(
        [(1, 0, "delta", 1)]
    )
    assert to_multiset(
        audits.cell_conflicts(spark, input_dir), "versions", "kind"
    ) == to_multiset([(100_001, "superseded")] * 2)
