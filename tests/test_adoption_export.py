"""Tests for the adoption export: legacy versus corrected rules, and state across runs."""

from dataclasses import replace
from datetime import timedelta

import pytest

from merchfeed.operators.run_log import MissingWatermarkError, read_watermark
from merchfeed.plans.adoption_export import (
    DateParseError,
    prepare_adoption_export,
    run_adoption_export,
)
from merchfeed.plans.catch_up import get_missed_run_times, run_catch_up
from merchfeed.plans.handover import extract_new_runs
from merchfeed.plans.nightly import run_nightly
from merchfeed.plans.rules import CORRECTED, LEGACY
from merchfeed.plans.season_load import run_season_load
from merchfeed.sources.extract import read_extract
from merchfeed.sources.schemas import STAGING_SCHEMA
from merchfeed.sources.state import State
from merchfeed.sources.tables import Tables
from tests.support import to_multiset, write_tables
from tests.workbooks import (
    RUN_TIME,
    WATERMARK,
    make_adopted_row,
    make_ledger_entry,
    make_planning_tables,
)

DAY = timedelta(days=1)


@pytest.fixture(scope="module")
def quirks_dir(tmp_path_factory):
    cells = [
        *make_adopted_row(1, 23, "known"),
        *make_adopted_row(12, 3, None, note="tagged like (1, 23)"),
        *make_adopted_row(1, 1, "added"),
        *make_adopted_row(1, 2, "b", note="from the future", changed=RUN_TIME + DAY),
        *make_adopted_row(2, 0, "c", note="S-M-L"),
        *make_adopted_row(3, 0, "in a new workbook"),
        *make_adopted_row(4, 0, "initial"),
    ]
    ledger = [
        make_ledger_entry(1, "known"),
        make_ledger_entry(1, "a"),
        make_ledger_entry(1, "b"),
        make_ledger_entry(2, "b"),
        make_ledger_entry(2, "c"),
    ]
    tables = make_planning_tables(cells, initial=(4,), adoption_ledger=ledger)
    season = {"flex_year": "2024", "flex_season": "FALL"}
    tables["mat_reporting"].append(
        {"planning_choice": "added ", "generic_desc": "Tee", **season}
    )
    return write_tables(tmp_path_factory.mktemp("quirks"), **tables)


@pytest.fixture(scope="module")
def established(spark, quirks_dir, tmp_path_factory):
    return run_adoption_export(
        spark, quirks_dir, str(tmp_path_factory.mktemp("state")), RUN_TIME
    )


@pytest.fixture(scope="module")
def corrected(spark, quirks_dir, tmp_path_factory):
    state_dir = str(tmp_path_factory.mktemp("state"))
    return run_adoption_export(spark, quirks_dir, state_dir, RUN_TIME, CORRECTED)


def get_staged_values(state, field_name: str) -> set:
    return {
        row.fieldvalue
        for row in state.read("staging").collect()
        if row.sf_fieldname == field_name
    }


def get_change_flags(state) -> dict:
    choices_df = state.read("staging").filter("sf_fieldname = 'Planning_Choice__c'")
    return dict(choices_df.select("fieldvalue", "new_add_delete").collect())


def get_ledger_keys(state) -> set:
    return set(
        to_multiset(state.read("adoption_ledger"), "magtemplates_id", "planning_choice")
    )


def test_change_flags_are_derived_from_ledger(established):
    assert get_change_flags(established) == {
        **dict.fromkeys(("known", "b", "c")),
        "added": "A",
        "in a new workbook": "N",
        "initial": "N",
    }


def test_added_row_is_exported_in_full_with_normalized_dates(established):
    added_df = established.read("staging").filter("magtemplates_id = 1 AND row_id = 1")
    assert (
        to_multiset(added_df, "sf_fieldname", "fieldvalue")["Stamp__c", "2024-04-05"]
        == 1
    )


def test_only_legacy_export_includes_row_without_choice_on_key_collision(
    established, corrected
):
    assert "tagged like (1, 23)" in get_staged_values(
        established, "Note__c"
    ) - get_staged_values(corrected, "Note__c")


def test_only_corrected_export_excludes_changes_after_run_time(established, corrected):
    assert "from the future" in get_staged_values(
        established, "Note__c"
    ) - get_staged_values(corrected, "Note__c")


def test_only_corrected_export_keeps_descriptions_of_added_rows(established, corrected):
    assert get_staged_values(established, "Generic_Description__c") == set()
    assert get_staged_values(corrected, "Generic_Description__c") == {"Tee"}


def test_delete_notices_are_always_stored_but_only_exported_under_corrected_rules(
    established, corrected
):
    deleted_keys = to_multiset([(1, "a"), (2, "b")])
    columns = ("magtemplates_id", "fieldvalue")

    assert to_multiset(established.read("delete_notices"), *columns) == deleted_keys
    assert established.read("staging").filter("new_add_delete = 'D'").isEmpty()
    assert (
        to_multiset(corrected.read("staging").filter("new_add_delete = 'D'"), *columns)
        == deleted_keys
    )


def test_legacy_ledger_drops_active_entry_and_omits_new_entries(established, corrected):
    assert get_ledger_keys(established) == {(1, "known"), (2, "c"), (4, "initial")}
    assert get_ledger_keys(corrected) - get_ledger_keys(established) == {
        (1, "b"),
        (1, "added"),
        (3, "in a new workbook"),
    }


def test_reports_unparseable_dates(established):
    assert to_multiset(
        established.read("date_rejects"), "magtemplates_id", "unread_date"
    ) == to_multiset([(2, "S-M-L")])


def test_unparseable_date_fails_run_in_strict_mode(spark, quirks_dir, state_dir):
    strict_rules = replace(LEGACY, strict_dates=True)

    with pytest.raises(DateParseError, match="S-M-L"):
        run_adoption_export(spark, quirks_dir, state_dir, RUN_TIME, strict_rules)
    assert State(spark, state_dir).version == 0


def test_run_is_archived_and_logged(established):
    staging_df = established.read("staging")
    archive_df = established.read("archive")

    assert "new_add_delete" not in archive_df.columns
    assert to_multiset(archive_df, "backup_date") == {(RUN_TIME,): staging_df.count()}
    assert to_multiset(established.read("run_log").filter("id > 2")) == to_multiset(
        [(3, "adoption", RUN_TIME, staging_df.count())]
    )
    assert to_multiset(established.read("seasons"), "initial_data_loaded") == {
        ("Y",): 2
    }


def test_retry_is_idempotent_and_interrupted_run_can_restart(
    spark, quirks_dir, established
):
    state_dir = established.folder
    assert (
        run_adoption_export(spark, quirks_dir, state_dir, RUN_TIME).version
        == established.version
    )

    prepare_adoption_export(
        Tables(spark, quirks_dir), State(spark, state_dir), RUN_TIME + DAY
    )
    interrupted_state = State(spark, state_dir)
    for table in ("staging", "archive", "adoption_ledger", "seasons", "run_log"):
        assert interrupted_state.paths(table) == established.paths(table)

    restarted_state = run_adoption_export(spark, quirks_dir, state_dir, RUN_TIME + DAY)
    assert get_staged_values(restarted_state, "Note__c") == {"from the future"}
    assert restarted_state.read("run_log").count() == 4
    assert to_multiset(restarted_state.read("archive"), "backup_date") == {
        (RUN_TIME,): established.read("staging").count(),
        (RUN_TIME + DAY,): restarted_state.read("staging").count(),
    }


def test_missing_watermark_fails_job_without_blocking_other_job(
    spark, input_of, state_dir
):
    run_log = [{"id": 1, "job": "articles", "runtime": WATERMARK, "records": 0}]

    with pytest.raises(ExceptionGroup) as exc_info:
        run_nightly(spark, input_of(run_log=run_log), state_dir, RUN_TIME)
    state = State(spark, state_dir)
    assert exc_info.group_contains(MissingWatermarkError)
    assert "staging" not in state
    assert read_watermark(state.read("run_log"), "articles") == RUN_TIME


def test_season_load_is_exported_once_and_matches_nightly_run(
    spark, quirks_dir, established, state_dir, tmp_path
):
    first_state = run_season_load(spark, quirks_dir, state_dir, RUN_TIME)
    rerun_state = run_season_load(spark, quirks_dir, state_dir, RUN_TIME + DAY)
    (extract_dir,) = extract_new_runs(spark, state_dir, str(tmp_path / "outbox"))

    nightly_staging_df = established.read("staging").filter("magtemplates_id = 4")
    nightly_archive_df = established.read("archive").filter("magtemplates_id = 4")
    assert (
        to_multiset(read_extract(spark, f"{extract_dir}/records"))
        == to_multiset(nightly_staging_df, *STAGING_SCHEMA.names)
        != {}
    )
    assert to_multiset(rerun_state.read("archive")) == to_multiset(nightly_archive_df)
    assert to_multiset(rerun_state.read("adoption_ledger")) == to_multiset(
        first_state.read("adoption_ledger")
    )


def test_missed_run_times_end_at_given_time():
    assert get_missed_run_times(RUN_TIME - 2 * DAY, RUN_TIME) == [
        RUN_TIME - DAY,
        RUN_TIME,
    ]
    assert get_missed_run_times(RUN_TIME - 1.5 * DAY, RUN_TIME) == [
        RUN_TIME - DAY,
        RUN_TIME,
    ]
    assert (
        get_missed_run_times(RUN_TIME, RUN_TIME)
        == get_missed_run_times(RUN_TIME + DAY, RUN_TIME)
        == []
    )


def test_catch_up_matches_sequential_nightly_runs(spark, input_of, tmp_path):
    run_times = [WATERMARK + n * DAY for n in (1, 2, 3, 4)]
    at_second_run = run_times[1]
    after_second_run = run_times[1] + timedelta(seconds=1)
    cells = [
        *make_adopted_row(1, 0, "known", changed=run_times[0]),
        *make_adopted_row(1, 1, "added on the second night", changed=at_second_run),
        *make_adopted_row(1, 2, "added on the second night", changed=after_second_run),
        *make_adopted_row(
            2, 0, "new after its workbook left the ledger", changed=at_second_run
        ),
        *make_adopted_row(2, 1, "added a night later", changed=after_second_run),
        *make_adopted_row(3, 0, "initial, then changed", changed=after_second_run),
        *make_adopted_row(1, 3, "too late", changed=run_times[-1] + DAY),
    ]
    ledger = [make_ledger_entry(1, "known"), make_ledger_entry(2, "gone")]
    input_dir = input_of(
        **make_planning_tables(cells, initial=(3,), adoption_ledger=ledger)
    )

    catch_up_state = run_catch_up(
        spark, input_dir, str(tmp_path / "at_once"), run_times[-1]
    )
    staged_rows = to_multiset([])
    for run_time in run_times:
        nightly_state = run_adoption_export(
            spark, input_dir, str(tmp_path / "nightly"), run_time, CORRECTED
        )
        staged_rows += to_multiset(nightly_state.read("staging"))

    assert to_multiset(catch_up_state.read("staging")) == staged_rows
    for table in ("archive", "adoption_ledger", "seasons", "run_log"):
        assert to_multiset(catch_up_state.read(table)) == to_multiset(
            nightly_state.read(table)
        )
    assert (
        run_catch_up(spark, input_dir, catch_up_state.folder, run_times[-1]).version
        == catch_up_state.version
    )
