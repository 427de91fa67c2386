"""Tests for reloads, watermark rewinds, catalog tables, and per-run reads and extracts."""

from datetime import timedelta
from pathlib import Path

import pytest

from merchfeed import cli
from merchfeed.functions.cells import ROW_KEY
from merchfeed.operators.delivery import build_value_history
from merchfeed.operators.run_log import read_watermark
from merchfeed.plans import controls, runs
from merchfeed.plans.catch_up import run_catch_up
from merchfeed.plans.handover import extract_new_runs
from merchfeed.queries import exports
from merchfeed.session import create_small_dataframe
from merchfeed.sources.extract import read_extract
from merchfeed.sources.schemas import SchemaError
from merchfeed.sources.state import State
from merchfeed.sources.tables import Tables
from tests.support import to_multiset
from tests.workbooks import (
    OLD_TIME,
    RUN_TIME,
    WATERMARK,
    make_adopted_row,
    make_ledger_entry,
    make_planning_tables,
)

NIGHTLY_RUN_TIMES = [WATERMARK + timedelta(days=days) for days in (1, 2, 3, 4)]
# Each choice is exported with its Name, flag, colour and six workbook and row metadata records.
CHOICE_RECORDS = 10


@pytest.fixture
def outage_dir(input_of):
    cells = [
        *make_adopted_row(1, 0, "known", "first night", NIGHTLY_RUN_TIMES[0]),
        *make_adopted_row(1, 1, "added", "second night", NIGHTLY_RUN_TIMES[1]),
        *make_adopted_row(2, 0, "new", "fourth night", NIGHTLY_RUN_TIMES[3]),
    ]
    color = {"season_shortname": "FA24", "color_marketing_name": "Ruby"}
    reporting_rows = [
        dict(zip(ROW_KEY, key), **color) for key in ((1, 0), (1, 1), (2, 0))
    ]
    ledger = [make_ledger_entry(1, "known"), make_ledger_entry(1, "gone")]
    return input_of(
        **make_planning_tables(
            cells, adoption_ledger=ledger, mat_reporting=reporting_rows
        )
    )


@pytest.fixture
def command(spark, outage_dir, state_dir):
    def run_command(name: str, *options: str) -> State:
        arguments = [name, "--input", outage_dir, "--state", state_dir, *options]
        cli.run(spark, cli.parse_arguments(arguments))
        return State(spark, state_dir)

    return run_command


def get_staged_notes(staging) -> list[str]:
    return sorted(
        row.fieldvalue for row in staging.filter("sf_fieldname = 'Note__c'").collect()
    )


def test_catch_up_summarizes_each_nightly_run(spark, outage_dir):
    assert to_multiset(
        exports.adoption_catch_up(spark, outage_dir, NIGHTLY_RUN_TIMES[3])
    ) == to_multiset(
        [
            (NIGHTLY_RUN_TIMES[0], WATERMARK, CHOICE_RECORDS + 2, 0, 0, 1, 1),
            (
                NIGHTLY_RUN_TIMES[1],
                NIGHTLY_RUN_TIMES[0],
                CHOICE_RECORDS + 3,
                0,
                1,
                0,
                0,
            ),
            (NIGHTLY_RUN_TIMES[2], NIGHTLY_RUN_TIMES[1], 0, 0, 0, 0, 0),
            (
                NIGHTLY_RUN_TIMES[3],
                NIGHTLY_RUN_TIMES[2],
                CHOICE_RECORDS + 1,
                1,
                0,
                0,
                0,
            ),
        ]
    )


def test_each_run_is_extracted_once_in_order(spark, outage_dir, state_dir, tmp_path):
    state = run_catch_up(spark, outage_dir, state_dir, NIGHTLY_RUN_TIMES[3])
    outbox = tmp_path / "outbox"
    extract_dirs = extract_new_runs(spark, state_dir, str(outbox))

    assert extract_new_runs(spark, state_dir, str(outbox)) == []
    assert list(map(Path, extract_dirs)) == sorted(outbox.iterdir())
    assert [
        get_staged_notes(read_extract(spark, f"{extract_dir}/records"))
        for extract_dir in extract_dirs
    ] == [
        ["first night"],
        ["second night"],
        ["fourth night"],
    ]
    first_part, _ = state.paths("archive")
    assert all(
        first_part in file
        for file in runs.read_archived_run(state, NIGHTLY_RUN_TIMES[0]).inputFiles()
    )


def test_rewind_replays_changes_and_reload_exports_all_cells_once(command):
    def run_nightly(day_offset: int):
        run_time = (RUN_TIME + timedelta(days=day_offset)).isoformat()
        return command("nightly", "--jobs=adoption", f"--run-time={run_time}").read(
            "staging"
        )

    run_nightly(0)
    run_log = command(
        "rewind", "--job=adoption", f"--to={NIGHTLY_RUN_TIMES[2].isoformat()}"
    ).read("run_log")
    assert read_watermark(run_log, "articles") == WATERMARK
    assert get_staged_notes(run_nightly(1)) == ["fourth night"]

    for _ in ("request", "same request again"):
        command("reload-seasons", "--seasons", "1")
    assert run_nightly(2).count() == 3 * (CHOICE_RECORDS + 3)
    assert run_nightly(3).isEmpty()


def test_rewind_cannot_advance_watermark(spark, outage_dir, state_dir):
    with pytest.raises(ValueError, match="would be skipped"):
        controls.rewind(spark, outage_dir, state_dir, "adoption", RUN_TIME)


def test_views_reflect_each_export_run_from_catalog_tables(spark, outage_dir):
    counts = exports.named_table_exports(
        spark, outage_dir, (NIGHTLY_RUN_TIMES[2], RUN_TIME)
    )
    first_count = 3 * CHOICE_RECORDS + 5
    second_count = CHOICE_RECORDS + 1
    expected = {
        "adoption_staging": (first_count, second_count),
        "marketplace_articles": (0, 0),
        "adoption_archive": (first_count, first_count + second_count),
        "current_ledger": (1, 1),
        "current_seasons": (2, 2),
        "current_run_log": (4, 6),
        "reporting_snapshot": (3, 3),
    }

    assert to_multiset(counts) == to_multiset(
        (run_time, view, row_count, row_count)
        for view, row_counts in expected.items()
        for run_time, row_count in zip((NIGHTLY_RUN_TIMES[2], RUN_TIME), row_counts)
    )
    assert Tables(spark, outage_dir).cells.count() == 18


def test_catalog_view_schema_is_validated(spark):
    spark.range(1).createOrReplaceTempView("only_ids")
    with pytest.raises(SchemaError, match="job is missing"):
        Tables(spark, {"run_log": "only_ids"}).check("run_log")


def test_reverted_value_starts_new_history_period(spark):
    first_run, second_run, third_run, fourth_run = NIGHTLY_RUN_TIMES
    archived_records = [
        ("Note__c", "a", RUN_TIME, first_run, "N"),
        ("Note__c", "older", OLD_TIME, first_run, "N"),
        ("Note__c", "a", None, second_run, "N"),
        ("Note__c", None, RUN_TIME, third_run, "N"),
        ("Note__c", "a", RUN_TIME, fourth_run, "N"),
        ("Note__c", "a", RUN_TIME, fourth_run, "N"),
        ("Stamp__c", None, RUN_TIME, first_run, "N"),
        ("Stamp__c", None, RUN_TIME, fourth_run, "N"),
        ("Stamp__c", "a notice", RUN_TIME, second_run, None),
        (None, "nameless", RUN_TIME, first_run, "N"),
    ]
    schema = (
        "magtemplates_id bigint, row_id bigint, sf_fieldname string, fieldvalue string,"
        " modified_date timestamp_ntz, backup_date timestamp_ntz, status string"
    )
    history = build_value_history(
        create_small_dataframe(
            spark, schema, [(1, 0, *record) for record in archived_records]
        )
    )

    assert to_multiset(history) == to_multiset(
        [
            (1, 0, "Note__c", first_run, third_run, "a", 2),
            (1, 0, "Note__c", third_run, fourth_run, None, 1),
            (1, 0, "Note__c", fourth_run, None, "a", 1),
            (1, 0, "Stamp__c", first_run, None, None, 2),
        ]
    )
