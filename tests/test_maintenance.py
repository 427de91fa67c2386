"""Tests for cell validation, ledger maintenance and the CLI."""

import pytest

from merchfeed import cli
from merchfeed.plans import maintenance
from merchfeed.sources.state import State
from merchfeed.sources.tables import Tables
from tests.support import to_multiset
from tests.workbooks import (
    OLD_TIME,
    RECENT_TIME,
    RUN_TIME,
    WATERMARK,
    make_adopted_row,
    make_cell,
    make_ledger_entry,
    make_planning_tables,
)


def test_union_of_accepted_and_quarantined_cells_equals_input(
    spark, tangled_dir, state_dir
):
    state = maintenance.run_cell_validation(spark, tangled_dir, state_dir, RUN_TIME)
    output_cells = to_multiset(state.read("accepted_cells")) + to_multiset(
        state.read("quarantined_cells").drop("reason")
    )

    assert output_cells == to_multiset(Tables(spark, tangled_dir).cells)


def test_ledger_upsert_is_idempotent(spark, tangled_dir, state_dir):
    first_state = maintenance.run_ledger_upsert(spark, tangled_dir, state_dir, RUN_TIME)
    second_state = maintenance.run_ledger_upsert(
        spark, tangled_dir, state_dir, RUN_TIME
    )

    assert len(to_multiset(first_state.read("ledger_actions"), "action")) == 3
    assert set(to_multiset(second_state.read("ledger_actions"), "action")) == {
        ("kept",)
    }
    assert to_multiset(second_state.read("adoption_ledger")) == to_multiset(
        first_state.read("adoption_ledger")
    )


def test_ledger_rebuild_excludes_unprocessed_choices(spark, input_of, state_dir):
    cells = [
        *make_adopted_row(1, 0, "seen"),
        *make_adopted_row(1, 1, None),
        make_cell(1, 1, 3, "unseen", RECENT_TIME),
    ]
    state = maintenance.run_ledger_rebuild(
        spark, input_of(**make_planning_tables(cells)), state_dir
    )

    assert to_multiset(state.read("adoption_ledger")) == to_multiset(
        [(1, "seen", WATERMARK)]
    )
    assert to_multiset(state.read("choice_readiness")) == to_multiset(
        [(1, "seen", OLD_TIME, WATERMARK), (1, "unseen", RECENT_TIME, None)]
    )


def test_ledger_rebuild_handles_empty_run_log(spark, input_of, state_dir):
    input_dir = input_of(
        **make_planning_tables(make_adopted_row(1, 0, "A"), run_log=[])
    )
    state = maintenance.run_ledger_rebuild(spark, input_dir, state_dir)

    assert to_multiset(state.read("choice_readiness")) == to_multiset(
        [(1, "A", OLD_TIME, None)]
    )


def test_cli_command_runs_job(spark, input_of, state_dir):
    ledger = [make_ledger_entry(1, "A"), make_ledger_entry(2, "gone")]
    input_dir = input_of(
        **make_planning_tables(make_adopted_row(1, 0, "A"), adoption_ledger=ledger)
    )
    options = cli.parse_arguments(
        ["prune-ledger", "--input", input_dir, "--state", state_dir]
    )

    assert "version 1" in cli.run(spark, options)
    assert to_multiset(State(spark, state_dir).read("adoption_ledger")) == to_multiset(
        [(1, "A", OLD_TIME)]
    )


def test_cli_rejects_timezone_aware_run_time():
    with pytest.raises(SystemExit):
        cli.parse_arguments(
            ["nightly", "--input=a", "--state=b", "--run-time=2024-07-01T00:00Z"]
        )
