"""Tests for streaming jobs: state across micro-batches, late data and failure recovery."""

from datetime import timedelta
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from merchfeed.plans.adoption_export import run_adoption_export
from merchfeed.plans.handover import extract_new_runs
from merchfeed.plans.rules import CORRECTED
from merchfeed.sources.state import State
from merchfeed.streaming import adoption, articles, cells
from merchfeed.streaming.batches import StreamTarget, read_feed
from merchfeed.streaming.running_table import IncrementalTable
from tests.support import to_multiset, count_shuffled_rows, write_parquet_file
from tests.workbooks import (
    OLD_TIME,
    RECENT_TIME,
    RUN_TIME,
    make_adopted_row,
    make_cell,
    make_ledger_entry,
    make_planning_tables,
)

MINUTE = timedelta(minutes=1)


def get_ledger_choices(state: State) -> list[str]:
    return sorted(
        row.planning_choice for row in state.read("adoption_ledger").collect()
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that adds a Parquet file to a table's feed and returns the stream."""
    file_numbers = count()

    def append_to_feed(rows: list[dict], table: str = "mat_cells"):
        temp_file = tmp_path / table / ".arriving"
        write_parquet_file(temp_file, table, rows)
        temp_file.rename(temp_file.with_name(f"{next(file_numbers)}.parquet"))
        return read_feed(spark, str(tmp_path / table), table)

    return append_to_feed


@pytest.fixture
def target(state_dir):
    minutes = count()
    return StreamTarget(state_dir, clock=lambda: RUN_TIME + next(minutes) * MINUTE)


@pytest.fixture
def run(spark, target):
    """Provide a helper that processes available input, stops and returns the published state."""

    def run_to_completion(start_query, *args) -> State:
        start_query(*args, target).awaitTermination()
        return State(spark, target.state_dir)

    return run_to_completion


@pytest.fixture
def crash(run, monkeypatch):
    """Provide a helper that runs a job and fails it just before or after it publishes its batch."""
    original_publish = State.publish

    def run_with_failure(after_publish: bool, start_query, *args) -> None:
        def failing_publish(state: State) -> None:
            if after_publish:
                original_publish(state)
            raise OSError("made-up failure")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(State, "publish", failing_publish)
            run(start_query, *args)

    return run_with_failure


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_applied_exactly_once_after_crash(deliver, run, crash, published):
    crash(
        published,
        cells.start_cell_upsert,
        deliver([make_cell(1, 0, 3, None, RECENT_TIME)]),
    )
    state = run(
        cells.start_cell_upsert,
        deliver([make_cell(1, 0, 3, "older, but late", OLD_TIME)]),
    )

    assert to_multiset(state.read(cells.CURRENT_CELLS.name)) == to_multiset(
        [(1, 0, 3, None, OLD_TIME, RECENT_TIME, 2)]
    )


def test_article_feeds_join_in_either_arrival_order_after_crash(
    deliver, run, crash, input_of
):
    def deliver_feeds(article_id: str, listed_article_id: str):
        listing = {
            "objek": listed_article_id,
            "atinn": "MARKETPLACE",
            "atwrt": "0001",
            "last_update_ts": OLD_TIME,
        }
        return (
            deliver([{"matnr": article_id, "last_update_ts": RECENT_TIME}], "articles"),
            deliver([listing], "article_chars"),
        )

    input_dir = input_of(**make_planning_tables([]))
    crash(True, articles.start_changed_articles, *deliver_feeds("a", "b"), input_dir)
    state = run(articles.start_changed_articles, *deliver_feeds("b", "a"), input_dir)

    assert to_multiset(state.read(articles.CHANGED_ARTICLES.name)) == to_multiset(
        [("a", "article", RECENT_TIME), ("b", "article", RECENT_TIME)]
    )


def test_query_with_trigger_interval_keeps_running(spark, deliver, state_dir):
    query = cells.start_cell_upsert(
        deliver([make_cell(1, 0, 3, "A")]), StreamTarget(state_dir, "1 second")
    )
    try:
        query.processAllAvailable()
        deliver([make_cell(1, 0, 3, "B", RECENT_TIME)])
        query.processAllAvailable()
    finally:
        query.stop()

    current_df = State(spark, state_dir).read(cells.CURRENT_CELLS.name)
    assert to_multiset(current_df, "fieldvalue", "versions") == to_multiset([("B", 2)])


def test_late_cell_merges_adjacent_sessions(deliver, run):
    def deliver_edits(*minutes: float):
        return deliver(
            [make_cell(1, 0, 3, "A", OLD_TIME + minute * MINUTE) for minute in minutes]
        )

    initial_state = run(cells.start_edit_sessions, deliver_edits(0, 60, 90.5))
    merged_state = run(cells.start_edit_sessions, deliver_edits(30))

    assert to_multiset(initial_state.read(cells.EDIT_SESSIONS.name), "edits") == {
        (1,): 3
    }
    assert to_multiset(
        merged_state.read(cells.EDIT_SESSIONS.name), "first_edit", "edits"
    ) == to_multiset([(OLD_TIME, 3), (OLD_TIME + 90.5 * MINUTE, 1)])


def test_delta_staging_deduplicates_redelivered_cells(deliver, run, input_of):
    changed_cell = make_cell(1, 0, 77, None, RECENT_TIME, created=None)
    input_dir = input_of(
        **make_planning_tables([*make_adopted_row(1, 0, "A"), changed_cell])
    )
    run(adoption.start_delta_staging, deliver([changed_cell, changed_cell]), input_dir)
    state = run(adoption.start_delta_staging, deliver([changed_cell]), input_dir)

    assert to_multiset(state.read("staged_changes")) == to_multiset(
        [(1, 0, "Note__c", None, None, None, RECENT_TIME)]
    )


def test_announced_choices_are_added_to_ledger_once_and_keep_their_flag(
    deliver, run, input_of
):
    choice_cells = [
        make_cell(2, 0, 3, "A", RUN_TIME),
        make_cell(2, 1, 3, "A", RECENT_TIME),
        make_cell(2, 2, 3, "B", RECENT_TIME),
    ]
    input_dir = input_of(
        **make_planning_tables(
            choice_cells, adoption_ledger=[make_ledger_entry(1, "given")]
        )
    )
    run(adoption.start_choice_flags, deliver(choice_cells[:1]), input_dir)
    state = run(adoption.start_choice_flags, deliver(choice_cells[1:]), input_dir)

    assert to_multiset(state.read(adoption.ANNOUNCED_CHOICES.name)) == to_multiset(
        [(2, "A", "N", RECENT_TIME), (2, "B", "N", RECENT_TIME)]
    )
    assert get_ledger_choices(state) == ["A", "B", "given"]


def test_streaming_export_persists_ledger_across_batches(deliver, run, input_of):
    first_batch = make_adopted_row(1, 0, "A", changed=RUN_TIME)
    second_batch = make_adopted_row(1, 1, "B", changed=RECENT_TIME)
    stored_cells = [
        *first_batch,
        *second_batch,
        *make_adopted_row(2, 0, "initial", changed=OLD_TIME),
    ]
    input_dir = input_of(
        **make_planning_tables(
            stored_cells, initial=(2,), adoption_ledger=[make_ledger_entry(3, "gone")]
        )
    )
    run(adoption.start_adoption_export, deliver(first_batch), input_dir)
    state = run(adoption.start_adoption_export, deliver(second_batch), input_dir)

    staging_df = state.read("staging")
    choices_df = staging_df.filter("sf_fieldname = 'Planning_Choice__c'")
    assert to_multiset(
        choices_df, "run_time", "fieldvalue", "new_add_delete"
    ) == to_multiset(
        [
            (RUN_TIME, "A", "N"),
            (RUN_TIME, "initial", "N"),
            (RUN_TIME, "gone", "D"),
            (RUN_TIME + MINUTE, "B", "A"),
        ]
    )
    assert get_ledger_choices(state) == ["A", "B", "initial"]
    assert to_multiset(state.read("archive"), "backup_date") == to_multiset(
        staging_df, "run_time"
    )
    assert to_multiset(
        state.read("run_log").filter("id > 2"), "runtime", "records"
    ) == to_multiset(staging_df.groupBy("run_time").count())


def test_incremental_table_upsert_keeps_part_count_low(spark, state_dir):
    totals_table = IncrementalTable(
        "totals", "SELECT id, sum(n) AS n FROM {parts} GROUP BY id"
    )
    state = State(spark, state_dir)
    for batch_id in range(12):
        totals_table.upsert(
            spark.range(batch_id * 500, 500 + batch_id * 1000).selectExpr("id", "1L n"),
            state,
        )

    assert len(state.paths("totals")) <= 5
    assert dict(state.read("totals").collect()) == {
        n: sum(batch_id * 500 <= n < 500 + batch_id * 1000 for batch_id in range(12))
        for n in range(11_500)
    }


@pytest.mark.parametrize(
    "start, table, columns, expected",
    [
        (
            cells.start_cell_upsert,
            "current_cells",
            ("fieldvalue", "versions"),
            ("new", 3),
        ),
        (cells.start_row_states, "row_states", ("row_id", "generic_at"), (0, OLD_TIME)),
        (
            cells.start_edit_sessions,
            "edit_sessions",
            ("first_edit", "edits"),
            (OLD_TIME, 3),
        ),
    ],
)
def test_read_returns_one_current_row_per_key(
    deliver, run, start, table, columns, expected
):
    for value, minutes in (("old", 1), ("new", 2), ("late", 0)):
        state = run(
            start, deliver([make_cell(1, 0, 6, value, OLD_TIME + minutes * MINUTE)])
        )

    assert len(state.paths(table)) > 1
    assert to_multiset(state.read(table), *columns) == to_multiset([expected])
    assert to_multiset(state.spark.sql(state.as_sql(table))) == to_multiset(
        state.read(table)
    )


def test_repeated_article_updates_yield_one_current_row(deliver, run, input_of):
    input_dir = input_of(**make_planning_tables([]))
    for updated_at in (OLD_TIME, RUN_TIME):
        listing = {
            "objek": "a",
            "atinn": "MARKETPLACE",
            "atwrt": "0001",
            "last_update_ts": updated_at,
        }
        articles_df = deliver(
            [{"matnr": "a", "last_update_ts": RECENT_TIME}], "articles"
        )
        listings_df = deliver([listing], "article_chars")
        state = run(
            articles.start_changed_articles, articles_df, listings_df, input_dir
        )

    assert to_multiset(state.read("changed_articles")) == to_multiset(
        [("a", "both", RUN_TIME)]
    )


def test_streaming_export_emits_same_changes_as_batch_export_without_duplicate_cells(
    spark, deliver, run, input_of, tmp_path
):
    choices_by_row = {(1, 0): "known", (1, 1): "added", (2, 0): "initial"}
    stored_cells = [
        cell
        for row_key, choice in choices_by_row.items()
        for cell in make_adopted_row(*row_key, choice)
    ]
    stamp_cells = [
        make_cell(*row_key, 184, "6/20/2024", RECENT_TIME) for row_key in choices_by_row
    ]
    tables = make_planning_tables(
        stored_cells + stamp_cells,
        initial=(2,),
        adoption_ledger=[make_ledger_entry(1, "known")],
    )
    input_dir = input_of(**tables)
    outbox_dir = str(tmp_path / "outbox")
    batch_state = run_adoption_export(
        spark, input_dir, str(tmp_path / "at_once"), RUN_TIME, CORRECTED
    )
    extract_counts = []
    for batch in (stored_cells, stamp_cells, stored_cells + stamp_cells):
        stream_state = run(adoption.start_adoption_export, deliver(batch), input_dir)
        extract_counts.append(
            len(extract_new_runs(spark, stream_state.folder, outbox_dir))
        )

    def get_cell_records(state: State):
        records_df = state.read("staging").filter(
            "sf_fieldname IN ('Generic__c', 'Note__c', 'Stamp__c')"
        )
        return to_multiset(records_df.drop("run_time"))

    assert get_cell_records(stream_state) == get_cell_records(batch_state)
    assert get_ledger_choices(stream_state) == get_ledger_choices(batch_state)
    later_runs_df = stream_state.read("staging").filter(
        f"run_time > TIMESTAMP_NTZ '{RUN_TIME}'"
    )
    assert set(to_multiset(later_runs_df, "magtemplates_id", "row_id")) == {(1, 0)}
    assert extract_counts == [1, 1, 0]


def test_deleted_choices_are_detected_in_batch_workbooks_and_globally_on_sweep(
    deliver, run, input_of
):
    start_query = partial(adoption.start_adoption_export, sweep_every=2 * MINUTE)
    original_cells = [*make_adopted_row(1, 0, "a"), *make_adopted_row(2, 0, "b")]
    updated_cell = make_cell(1, 0, 3, "c", RUN_TIME)
    updated_input_dir = input_of(
        **make_planning_tables([*make_adopted_row(1, 0, None), updated_cell])
    )
    first_state = run(
        start_query,
        deliver(original_cells),
        input_of(**make_planning_tables(original_cells)),
    )
    second_state = run(start_query, deliver([updated_cell]), updated_input_dir)
    state_after_sweep = run(start_query, deliver([updated_cell]), updated_input_dir)

    assert get_ledger_choices(second_state) == ["b", "c"]
    assert second_state.paths("adoption_ledger")[:1] == first_state.paths(
        "adoption_ledger"
    )
    assert get_ledger_choices(state_after_sweep) == ["c"]
    deleted_df = state_after_sweep.read("staging").filter("new_add_delete = 'D'")
    assert to_multiset(deleted_df, "fieldvalue", "run_time") == to_multiset(
        [("a", RUN_TIME + MINUTE), ("b", RUN_TIME + 2 * MINUTE)]
    )


@pytest.mark.parametrize(
    "start", [adoption.start_adoption_export, adoption.start_delta_staging]
)
def test_micro_batch_does_not_shuffle_historical_data(
    spark, deliver, run, input_of, start
):
    historical_cells = [
        cell
        for workbook_id in range(2, 3000)
        for cell in make_adopted_row(workbook_id, 0, f"choice {workbook_id}")
    ]
    late_cells = make_adopted_row(1, 0, "late", changed=RECENT_TIME - MINUTE)
    input_dir = input_of(**make_planning_tables(historical_cells + late_cells))
    run(start, deliver(historical_cells), input_dir)

    assert (
        0
        < count_shuffled_rows(spark, lambda: run(start, deliver(late_cells), input_dir))
        < 500
    )
