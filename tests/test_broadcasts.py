"""Tables that are small only as packed files stay out of the driver and of each task's memory."""

from pathlib import Path

import pytest

from merchfeed.operators.joins import join_size_aware, join_lookup
from merchfeed.operators.listings import select_changed_articles
from merchfeed.queries import audits, exports, streams
from merchfeed.session import changed_settings
from merchfeed.sources.tables import Tables
from merchfeed.sources.workspace import materialize
from merchfeed.streaming.adoption import _exclude_existing_records
from tests.support import (
    assert_matches_definition,
    to_multiset,
    get_physical_plan,
    collect_stage_metrics,
)
from tests.workbooks import make_adopted_row, make_cell, make_planning_tables

MB = 2**20
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def packed(spark, tmp_path):
    """A stored lookup whose files take half of the broadcast threshold."""
    path = str(tmp_path / "lookup")
    lookup = spark.range(20_000, numPartitions=1).selectExpr(
        "id AS key", "'FALL' AS name"
    )
    lookup.write.parquet(path)
    stored = sum(file.stat().st_size for file in Path(path).glob("*.parquet"))
    with changed_settings(spark, {BROADCAST_THRESHOLD_KEY: str(2 * stored)}):
        yield spark.read.parquet(path)


@pytest.fixture
def stages_with_many_approvals(spark, input_of):
    """Check a query on one adopted row and a style-colour master that packs into 3 MB."""
    tables = make_planning_tables(make_adopted_row(1, 0, "A"))
    approval = tables["stylecolors"][0]
    tables["stylecolors"] += [
        {**approval, "zz_choiceid": f"colour {n}"} for n in range(600_000)
    ]
    folder = input_of(**tables)

    def check(query) -> None:
        assert assert_matches_definition(query(spark, folder), query.__name__, folder)

    return lambda query: collect_stage_metrics(spark, lambda: check(query))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_a_lookup_that_is_small_only_as_stored_is_not_broadcast(spark, packed, how):
    rows = spark.range(10_000, 30_000).toDF("key")
    joined = join_lookup(rows, packed, "key", how)

    assert to_multiset(joined) == to_multiset(rows.join(packed, "key", how))
    assert "Broadcast" not in get_physical_plan(joined)


def test_a_far_larger_table_is_not_shuffled_for_such_a_lookup(spark, packed):
    rows = spark.range(10**9).toDF("key")

    for joined in (
        join_lookup(rows, packed, "key"),
        join_size_aware(packed, rows, "key"),
    ):
        assert "hashpartitioning" not in get_physical_plan(joined)


def test_a_restarted_export_keeps_the_master_out_of_the_driver(
    stages_with_many_approvals,
):
    stages = stages_with_many_approvals(exports.adoption_run_restart)
    assert max(stage.resultSize() for stage in stages) < MB


def test_selecting_articles_does_not_broadcast_their_listings(spark, input_of):
    numbers = [f"{n:018}" for n in range(20_000)]
    folder = input_of(
        articles=[{"matnr": n} for n in numbers],
        article_chars=[
            {"objek": n, "atinn": "MARKETPLACE", "atwrt": "0001"} for n in numbers
        ],
    )
    tables = Tables(spark, folder)
    with changed_settings(spark, {BROADCAST_THRESHOLD_KEY: "512k"}):
        selected = select_changed_articles(
            tables.articles, tables.characteristics, None
        )

        assert to_multiset(selected, "matnr", "selections") == to_multiset(
            (n, 1) for n in numbers
        )
        assert "Broadcast" not in get_physical_plan(selected)


def test_records_that_were_sent_before_are_not_broadcast(spark, input_of):
    cells = [make_cell(1, row, 77, "note") for row in range(20_000)]
    tables = Tables(spark, input_of(**make_planning_tables(cells)))
    records = materialize(tables.cells.join(tables.field_map, "fields_id"))
    with changed_settings(spark, {BROADCAST_THRESHOLD_KEY: "512k"}):
        unsent = _exclude_existing_records(
            records.filter("row_id != 7"), records, tables.cells
        )

        assert to_multiset(unsent, "row_id") == to_multiset([(7,)])
        assert "Broadcast" not in get_physical_plan(unsent)


def test_rule_gaps_do_not_hand_the_whole_master_to_each_task(
    stages_with_many_approvals,
):
    stages = stages_with_many_approvals(audits.qualification_rule_gaps)
    assert max(stage.resultSize() for stage in stages) < MB


def test_a_streamed_batch_keeps_the_master_out_of_the_driver(
    stages_with_many_approvals,
):
    stages = stages_with_many_approvals(streams.stream_stage_delta)
    assert max(stage.resultSize() for stage in stages) < MB
