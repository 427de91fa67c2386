"""Tests for each audit, using small synthetic inputs and hand-computed expected results."""

from datetime import timedelta
from decimal import Decimal

import pytest

from merchfeed.queries import audits, ledger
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


@pytest.fixture
def result(spark, input_of):
    """Return a function that runs an audit on cells and other tables, giving a row multiset."""
    return lambda audit, cells=(), **tables: to_multiset(
        audit(spark, input_of(**make_planning_tables(list(cells), **tables)))
    )


def value(
    number: str, name: str = "MARKETPLACE", code: str = "0001", changed=OLD_TIME
) -> dict:
    return {
        "objek": number,
        "atinn": name,
        "atwrt": code,
        "atzhl": code,
        "last_update_ts": changed,
    }


def article(number: str, **columns) -> dict:
    return {"matnr": number, "attyp": "02", "last_update_ts": OLD_TIME, **columns}


def exclude_field(field_id: int, cells: list[dict]) -> list[dict]:
    return [cell for cell in cells if cell["fields_id"] != field_id]


def test_validate_cells(result):
    invalid_cells = {
        "unknown_workbook": make_cell(9, 0, 3, " a", None),
        "unknown_season": make_cell(2, 0, 3, "a"),
        "missing_date": make_cell(1, 0, 3, " a", None),
        "modified_before_created": make_cell(
            1, 1, 3, "a", OLD_TIME, created=RECENT_TIME
        ),
        "future_date": make_cell(1, 2, 3, "a", RUN_TIME + timedelta(seconds=1)),
        "padded_key": make_cell(1, 3, 6, "a "),
    }
    valid_cells = [make_cell(1, 4, 77, " a note ", RUN_TIME), make_cell(1, 5, 3, None)]
    workbooks = [{"id": 1, "seasons_id": 1}, {"id": 2, "seasons_id": 99}]
    actual = result(
        audits.validate_cells,
        [*invalid_cells.values(), *valid_cells],
        workbooks=workbooks,
    )

    assert to_multiset((row[-1], *row[:2]) for row in actual.elements()) == to_multiset(
        (reason, cell["magtemplates_id"], cell["row_id"])
        for reason, cell in invalid_cells.items()
    )


def test_cell_conflicts(result):
    versions = {
        0: ("a", OLD_TIME),
        1: ("a", RECENT_TIME),
        2: (None, OLD_TIME),
        3: ("A", RECENT_TIME),
    }
    cells = [make_cell(1, row_id, 3, "a") for row_id in range(5)]
    cells += [make_cell(1, row_id, 3, *version) for row_id, version in versions.items()]

    assert result(audits.cell_conflicts, cells) == to_multiset(
        [
            (1, 0, 3, 2, 1, "repeat"),
            (1, 1, 3, 2, 1, "resaved"),
            (1, 2, 3, 2, 2, "tie"),
            (1, 3, 3, 2, 2, "superseded"),
        ]
    )


def test_workbook_rows_wide(result):
    cells = [
        *make_adopted_row(1, 0, "a"),
        make_cell(1, 0, 3, "b"),
        make_cell(1, 0, 6, "", RUN_TIME),
    ]
    assert result(audits.workbook_rows_wide, cells) == to_multiset(
        [(1, 0, "S1", "RED", "b", None, None, "4/5/2024", None, None, 5, RUN_TIME)]
    )


def test_row_key_collisions(result):
    cells = [
        make_cell(1, 23, 3, "a"),
        make_cell(1, 23, 6, "b"),
        make_cell(12, 3, 3, None),
        make_cell(1, 2, 3, "c"),
    ]
    assert result(audits.row_key_collisions, cells) == to_multiset(
        [(1, 23, "123", 2), (12, 3, "123", 2)]
    )


def test_name_collisions(result):
    cells = [
        make_cell(1, 0, 3, "2"),
        make_cell(1, 1, 3, "2"),
        make_cell(12, 0, 3, "", RUN_TIME),
    ]
    cells += [make_cell(1, 2, 3, "x")] * 2
    assert result(audits.name_collisions, cells) == to_multiset(
        [("12", 3, 2, RUN_TIME)]
    )


def test_reporting_drift(result):
    cells = [
        make_cell(1, 0, 3, " a"),
        make_cell(1, 1, 3, "a"),
        make_cell(1, 2, 77, None),
    ]
    reporting_rows = [
        {"magtemplates_id": 1, "row_id": row_id, "planning_choice": choice}
        for row_id, choice in ((0, "a "), (0, None), (1, "A"), (3, "a"), (None, "a"))
    ]
    assert result(
        audits.reporting_drift, cells, mat_reporting=reporting_rows
    ) == to_multiset(
        [
            (1, 1, "choice_differs", 1, 1),
            (1, 2, "missing_in_reporting", 1, 0),
            (1, 3, "missing_in_cells", 0, 1),
        ]
    )


def test_adoption_funnel(result):
    rows = (
        exclude_field(field_id, make_adopted_row(1, n, "a"))
        for n, field_id in enumerate((6, 2, 184, 3, 77))
    )
    step_counts = (5, 4, 3, 2, 1)
    assert result(
        audits.adoption_funnel, [cell for row in rows for cell in row]
    ) == to_multiset(
        [
            ("brand", 1, None, *step_counts),
            ("season", 1, None, *step_counts),
            ("all", None, None, *step_counts),
        ]
    )


def test_qualification_rule_gaps(result):
    cells = [
        *make_adopted_row(1, 0, "a"),
        *make_adopted_row(2, 0, "b"),
        *exclude_field(2, make_adopted_row(2, 1, "c")),
    ]
    assert result(audits.qualification_rule_gaps, cells, initial=(2,)) == to_multiset(
        [(1, 0, 1, "master"), (2, 1, 2, "reporting")]
    )


def test_overlooked_adoptions(result):
    cells = [
        *make_adopted_row(1, 0, "overlooked", note=None, changed=WATERMARK) * 2,
        make_cell(1, 0, 90, "in a field that is not exported", RECENT_TIME),
        *make_adopted_row(1, 1, "in the ledger", changed=OLD_TIME),
        *make_adopted_row(1, 2, "sent by another row", changed=OLD_TIME),
        *make_adopted_row(1, 3, "sent by another row"),
        *exclude_field(2, make_adopted_row(1, 4, "not adopted", changed=OLD_TIME)),
    ]
    actual = result(
        audits.overlooked_adoptions,
        cells,
        adoption_ledger=[make_ledger_entry(1, "in the ledger")],
    )
    assert actual == to_multiset([(1, 0, "overlooked", 1, WATERMARK)])


def test_changes_per_run(result):
    run_times = enumerate((WATERMARK, OLD_TIME, RUN_TIME, OLD_TIME))
    run_log = [
        {"id": n, "job": "adoption", "runtime": run_time, "records": 0}
        for n, run_time in run_times
    ]
    cells = [
        make_cell(1, 0, 3, "a", OLD_TIME),
        make_cell(1, 0, 3, "a", WATERMARK),
        make_cell(2, 0, 3, "a", None),
    ]
    cells += [
        make_cell(1, 0, 3, "b", RECENT_TIME),
        make_cell(1, 0, 6, "b", RUN_TIME),
        make_cell(1, 1, 3, "b", RUN_TIME),
    ]

    assert result(audits.changes_per_run, cells, run_log=run_log) == to_multiset(
        [
            (OLD_TIME, WATERMARK, 1, 1, 1),
            (WATERMARK, RUN_TIME, 3, 2, 1),
            (RUN_TIME, None, 0, 0, 0),
        ]
    )


def test_adopted_choice_listing(result):
    active_price = {"src": "price", "vkorg": "1108", "status": "A"}
    prices = (("priced", 4), ("priced", 6), ("unlisted", 9))
    actual = result(
        audits.adopted_choice_listing,
        [
            *make_adopted_row(1, 0, "a"),
            *make_adopted_row(1, 1, "b"),
            *exclude_field(184, make_adopted_row(1, 2, "c")),
        ],
        articles=[
            article(number, zz_choiceid=" a")
            for number in ("priced", "bare", "unlisted")
        ],
        article_chars=[value("priced"), value("priced"), value("bare")],
        master_records=[
            {**active_price, "matnr": n, "kbetr": Decimal(amount)}
            for n, amount in prices
        ],
    )
    assert actual == to_multiset(
        [(1, "a", 3, 2, 1, 4, 6), (1, "b", 0, 0, 0, None, None)]
    )


def test_article_export_blockers(result):
    articles = [
        article("no_type", attyp=""),
        article("generic", attyp="01"),
        article("no_style"),
        article("no_short_text", zz_style="x"),
        article("no_description", zz_style="y"),
        article("exported", zz_style="z"),
    ]
    texts = (
        ("mamt", "x", "D"),
        ("mamt", "y", "E"),
        ("mamt", "z", "E"),
        ("makt", "z", "E"),
    )
    actual = result(
        audits.article_export_blockers,
        articles=[*articles, article("unlisted")],
        article_chars=[value(row["matnr"]) for row in articles],
        master_records=[dict(zip(("src", "matnr", "spras"), text)) for text in texts],
    )
    assert actual == to_multiset(
        (row["matnr"], row.get("zz_style"), row["matnr"]) for row in articles[:-1]
    )


def test_marketplace_withdrawals(result):
    characteristics = [
        value(number, code="0002", changed=RECENT_TIME)
        for number in ("withdrawn", "also listed")
    ]
    characteristics += [value("also listed"), value("long gone", code="0002")]
    articles = [article(number) for number in ("withdrawn", "also listed", "long gone")]
    actual = result(
        audits.marketplace_withdrawals, articles=articles, article_chars=characteristics
    )

    assert actual == to_multiset([("withdrawn", RECENT_TIME)])


def test_missed_article_changes(result):
    articles = [
        article("missed"),
        article("sent", last_update_ts=RUN_TIME),
        article("unlisted"),
    ]
    changes = dict(
        STYLE_LIFECYCLE=RECENT_TIME,
        TREATMENT=RUN_TIME,
        TICKET=RUN_TIME,
        GRAPHIC_CH=OLD_TIME,
    ).items()
    characteristics = [
        value(row["matnr"], name, changed=updated_at)
        for row in articles
        for name, updated_at in changes
    ]
    characteristics += [value("missed"), value("sent")]
    actual = result(
        audits.missed_article_changes, articles=articles, article_chars=characteristics
    )

    assert actual == to_multiset([("missed", 2, RUN_TIME)])


def test_attribute_coverage(result):
    code = {"atinn": "7", "atnam": "TICKET", "atzhl": "0001", "atwtb": "Hang tag"}
    actual = result(
        audits.attribute_coverage,
        articles=[article(number) for number in "abcde"],
        article_chars=[
            *map(value, "abcd"),
            value("a", "TICKET", "1"),
            value("b", "TICKET", "9"),
        ],
        code_lists=[{"src": source, **code} for source in ("cabn", "cawn", "cawnt")],
    )
    assert (
        actual["NONE", "TICKET", 4, 2, 1, 0.25]
        == actual["NONE", "TREATMENT", 4, 0, 0, 0]
        == 1
    )
    assert actual.total() == 7


def test_orphan_references(result):
    cells = [
        make_cell(1, 0, 3, "a"),
        make_cell(1, 0, 99, "a"),
        make_cell(1, 1, 99, "a"),
    ]
    articles = [
        article("a", zz_style="b"),
        article("b", zz_style=""),
        article("c", zz_style="b "),
    ]
    actual = result(audits.orphan_references, cells, articles=articles)

    assert actual == to_multiset(
        [
            ("cell_workbook", 3, 0, 0, 0),
            ("cell_field", 3, 0, 2, 1),
            ("ledger_workbook", 0, 0, 0, 0),
            ("workbook_season", 1, 0, 0, 0),
            ("workbook_brand", 1, 1, 0, 0),
            ("article_style", 3, 1, 1, 1),
            ("article_subclass", 3, 3, 0, 0),
            ("characteristic_article", 0, 0, 0, 0),
            ("spec_root", 0, 0, 0, 0),
        ]
    )


def test_style_identity_groups(result):
    rows = (("s1", "g2"), (" s2", "g2 "), ("s2", "g1"), ("s3", " "))
    cells = [
        make_cell(1, n, *cell_args)
        for n, codes in enumerate(rows)
        for cell_args in zip((1, 6), codes)
    ]
    connected_members = [
        ("plm", "s1"),
        ("plm", "s2"),
        ("generic", "g1"),
        ("generic", "g2"),
    ]

    assert result(audits.style_identity_groups, cells) == to_multiset(
        [
            *((*member, "generic:g1", 4) for member in connected_members),
            ("plm", "s3", "plm:s3", 1),
        ]
    )


def test_ledger_reconciliation(result):
    cells = [make_cell(1, 0, 3, "b"), make_cell(1, 1, 3, "b"), make_cell(2, 0, 3, "c")]
    entries = [
        make_ledger_entry(1, "a"),
        make_ledger_entry(1, "b"),
        make_ledger_entry(2, "b"),
    ]

    assert result(
        ledger.ledger_reconciliation, cells, adoption_ledger=entries
    ) == to_multiset(
        [
            (1, "a", 1, 0, "ledger_only", False),
            (1, "b", 1, 2, "both", True),
            (2, "b", 1, 0, "ledger_only", False),
            (2, "c", 0, 1, "cells_only", False),
        ]
    )
