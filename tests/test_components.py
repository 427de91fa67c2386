"""Tests for connected components and the style identity groups derived from them."""

from collections import defaultdict
from random import Random

from merchfeed.operators.components import connected_components
from merchfeed.queries.audits import style_identity_groups
from merchfeed.session import create_small_dataframe
from tests.support import to_multiset
from tests.workbooks import make_cell


def test_components_match_set_union_reference(spark):
    rng = Random(3)
    edges = [
        *((n, n + 1) for n in range(1000, 1600)),
        *((2000, n) for n in range(2001, 2500)),
        *(tuple(rng.sample(range(600), 2)) for _ in range(300)),
    ]
    expected = {}
    for left, right in edges:
        merged = expected.get(left, frozenset([left])) | expected.get(
            right, frozenset([right])
        )
        expected.update(dict.fromkeys(merged, merged))

    actual = defaultdict(set)
    for row in connected_components(
        create_small_dataframe(spark, "left int, right int", edges)
    ).collect():
        actual[row.component].add(row.node)
    assert set(map(frozenset, actual.values())) == set(expected.values())


def test_design_ids_in_same_row_are_linked_only_through_generic_number(spark, input_of):
    cell_args = [
        (0, 1, "a"),
        (0, 1, "b"),
        (1, 1, "c "),
        (1, 1, "d"),
        (1, 6, "c"),
        (2, 6, " "),
    ]
    input_dir = input_of(mat_cells=[make_cell(1, *args) for args in cell_args])

    assert to_multiset(style_identity_groups(spark, input_dir)) == to_multiset(
        [
            ("plm", "a", "plm:a", 1),
            ("plm", "b", "plm:b", 1),
            ("plm", "c", "generic:c", 3),
            ("plm", "d", "generic:c", 3),
            ("generic", "c", "generic:c", 3),
        ]
    )
